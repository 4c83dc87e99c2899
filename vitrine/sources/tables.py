"""Declared schemas of the raw tables and a reader that applies them.

Every job reads its inputs through :func:`read_table`, so a drifting file
fails loudly (or gains null columns) instead of silently changing types.
Reading with a declared schema also lets Spark skip footer-based inference
and prune columns at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

_GOAL = "STRUCT<name: STRING, minute: STRING, penalty: BOOLEAN, owngoal: BOOLEAN>"
_NAME = "STRUCT<name: STRING>"

SCHEMAS: dict[str, str] = {
    "pay_daily": (
        "ispb STRING, Data DATE, Quantidade BIGINT, CanalPrimario BIGINT, CanalSecundario BIGINT, "
        "Total DOUBLE, Media DOUBLE, _source_file STRING, _ingest_ts STRING"),
    "key_stock": (
        "Data DATE, ISPB STRING, Nome STRING, TipoChave STRING, NaturezaUsuario STRING, "
        "Segmento STRING, qtdChaves BIGINT, _snapshot STRING, _ingest_ts STRING"),
    "indicator_points": (
        "kpi_id STRING, area STRING, data_referencia DATE, valor DOUBLE, fonte STRING, _ingest_ts STRING"),
    "indicator_catalog": (
        "kpi_id STRING, label STRING, category STRING, display_order INT, frequency STRING, "
        "meta DOUBLE, banda DOUBLE, direction STRING, threshold_trend DOUBLE, unit_divisor DOUBLE, "
        "decimals INT"),
    "job_postings": (
        "source STRING, job_id STRING, company STRING, company_slug STRING, title STRING, "
        "description STRING, location STRING, city STRING, state STRING, country STRING, "
        "is_remote BOOLEAN, workplace_type STRING, published STRING, url STRING, contract_raw STRING, "
        "salary STRUCT<min: DOUBLE, max: DOUBLE, currency: STRING>, labels ARRAY<STRING>, "
        "is_pull_request BOOLEAN, matched_term STRING, snapshot_week STRING, _ingest_ts STRING"),
    "skill_rules": "tag STRING, position INT, patterns ARRAY<STRING>, tool STRING",
    "tool_signals": "snapshot STRING, signal STRING, tool STRING, item STRING, value BIGINT",
    "poll_registry": (
        "protocolo STRING, dt_registro STRING, dt_divulgacao STRING, nr_ano INT, uf STRING, "
        "empresa STRING, cnpj_empresa STRING, cargo STRING, propria STRING, qt_entrevistado STRING, "
        "vr_pesquisa STRING"),
    "poll_readings": (
        "uf STRING, medicao_id STRING, instituto STRING, dt_fim STRING, ano INT, cargo STRING, "
        "cenario STRING, candidato STRING, partido STRING, pct DOUBLE"),
    "voter_roll": (
        "ano_mes INT, uf STRING, cd_municipio BIGINT, nm_municipio STRING, genero STRING, "
        "faixa_etaria STRING, grau_instrucao STRING, cor_raca STRING, obrigatoriedade STRING, "
        "qt_eleitores BIGINT, qt_biometria BIGINT, qt_deficiencia BIGINT"),
    "fixtures": (
        "match_id BIGINT, competition STRING, num INT, round STRING, date STRING, time STRING, "
        "group_name STRING, team1 STRING, team2 STRING, "
        "score STRUCT<ft: ARRAY<INT>, ht: ARRAY<INT>, et: ARRAY<INT>, p: ARRAY<INT>>, "
        f"goals1 ARRAY<{_GOAL}>, goals2 ARRAY<{_GOAL}>"),
    "match_events": (
        "id STRING, match_id BIGINT, index INT, period INT, minute INT, second INT, "
        f"type {_NAME}, team {_NAME}, possession_team {_NAME}, player {_NAME}, "
        "location ARRAY<DOUBLE>, "
        f"pass STRUCT<outcome: {_NAME}, type: {_NAME}>, "
        f"shot STRUCT<xg: DOUBLE, outcome: {_NAME}, type: {_NAME}>, "
        f"duel STRUCT<type: {_NAME}, outcome: {_NAME}>, "
        "carry STRUCT<end_location: ARRAY<DOUBLE>>"),
    "events": (
        "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING"),
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
