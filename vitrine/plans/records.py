"""Records as landed from several feeds: disputes, legal proceedings, translations, labels and squads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.json_docs import filter_items, key_parity, pick_localized
from vitrine.operators.conform import conform
from vitrine.operators.people import age_profile
from vitrine.sources.tables import read_table

DISPUTE_LAYOUT = {
    "disputes": {"opened": ("QtdeContestados", "bigint", 0), "accepted": ("QtdeContestacoesAceitas", "bigint", 0),
                 "rejected": ("QtdeContestacoesRejeitadas", "bigint", 0),
                 "accepted_per_100k": ("AceitasPorCemMil", "double", 0.0),
                 "accepted_value": ("ValorContestadosAceitos", "double", 0.0)},
    "marked": {"users": ("QtdeUsuariosMarcados", "bigint", 0), "keys": ("QtdeChavesMarcadas", "bigint", 0)},
    "refunds": {"full": ("QtdeDevolvidaIntegral", "bigint", 0), "full_value": ("ValorDevolvidoIntegral", "double", 0.0),
                "partial": ("QtdeDevolvidaParcial", "bigint", 0), "partial_value": ("ValorDevolvidoParcial", "double", 0.0),
                "left_value": ("ValorResidual", "double", 0.0), "share": ("PercentualDevolucao", "double", 0.0)},
    "blocks": {"released": ("QtdeBloqueadosLiberados", "bigint", 0),
               "released_value": ("ValorBloqueadosLiberados", "double", 0.0),
               "returned": ("QtdeBloqueadosDevolvidos", "bigint", 0),
               "returned_value": ("ValorBloqueadosDevolvidos", "double", 0.0)},
}

BASELINE_LANGUAGE = "pt-BR"
LABEL_LOCALES = ["pt-BR", "en-GB"]
PROCEEDING = "struct<estagio: string, descricao: string, fonte: string, data: string>"
# Stages of a legal proceeding, from a clean record to a final judgement.
STAGES = ["ficha_limpa", "investigacao", "denuncia", "reu", "condenacao_1a", "transito"]
REPORTING_DAY = "2026-08-31"


def dispute_payload(stats: DataFrame) -> DataFrame:
    """One nested record per institution and month, from the version that landed last."""
    newest = stats.groupBy("ISPB", "AnoMes").agg(F.max(F.struct("_ingest_ts", *sorted(
        c for c in stats.columns if c not in ("ISPB", "AnoMes", "_ingest_ts")))).alias("row"))
    return conform(newest.select("ISPB", "AnoMes", "row.*"), DISPUTE_LAYOUT, keep=("ISPB", "AnoMes"))


def fraud_month_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    return dispute_payload(read_table(spark, base_dir, "dispute_stats"))


def json_key_parity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interface texts that a language lacks, or has beyond the baseline."""
    texts = read_table(spark, base_dir, "raw_records").filter("feed = 'translations' and lang is not null")
    return key_parity(texts, "bundle", "lang", "body", BASELINE_LANGUAGE)


def localized_label_pick(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display name of every labelled record."""
    rows = read_table(spark, base_dir, "raw_records").filter("feed = 'labels'")
    labels = F.transform(F.coalesce("labels", F.array().cast("array<struct<locale: string, description: string>>")),
                         lambda x: F.struct(x["locale"].alias("locale"), x["description"].alias("text")))
    return rows.select("record_id", "kind", pick_localized(labels, LABEL_LOCALES).alias("label"))


def squad_ages(squads: DataFrame, as_of: str = REPORTING_DAY) -> DataFrame:
    """Age profile per competition and team; birth dates may use slashes."""
    players = squads.select("competition", "team", F.inline("players")).withColumn(
        "born", F.replace(F.trim("date_of_birth"), F.lit("/"), F.lit("-")))
    return age_profile(players, ["competition", "team"], "born", as_of)


def squad_age_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return squad_ages(read_table(spark, base_dir, "squads"))


def proceeding_items(rows: DataFrame, stages: list[str]) -> DataFrame:
    """Candidates with their proceedings of a known stage that have a description."""
    return filter_items(rows, "body", PROCEEDING, lambda i: i["estagio"].isin(stages) & (
        F.coalesce(F.trim(i["descricao"]), F.lit("")) != ""))


def integrity_items(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = read_table(spark, base_dir, "raw_records").filter("feed = 'proceedings'")
    return proceeding_items(rows.select("record_id", "nome", "partido", "cargo", "uf", "body"), STAGES)
