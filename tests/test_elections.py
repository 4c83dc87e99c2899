"""Poll registry, voter roll and poll panel rules on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vitrine.plans import elections as E

REGISTRY = ("protocolo string, dt_registro string, dt_divulgacao string, nr_ano int, uf string, empresa string, "
            "cnpj_empresa string, cargo string, propria string, qt_entrevistado string, vr_pesquisa string")
READINGS = ("uf string, medicao_id string, instituto string, dt_fim string, ano int, cargo string, "
            "cenario string, candidato string, partido string, pct double")


def test_locale_numbers_and_dates(spark):
    df = spark.createDataFrame([("1.200",), ("12.500,50",), ("12500.50",), ("R$ 10",), ("NI",), ("",), (None,),
                                ("-1500",)], "t string")
    got = [r[0] for r in df.select(E.locale_number(F.col("t"))).collect()]
    assert got == [1200.0, 12500.5, 1250050.0, None, None, None, None, -1500.0]
    d = spark.createDataFrame([("01/05/2026",), ("31/02/2026",), ("2026-05-01",), ("x",)], "t string")
    assert [r[0] for r in d.select(E.br_date(F.col("t"))).collect()] == [dt.date(2026, 5, 1), None, None, None]


def test_registry_keeps_latest_registration_and_applies_ranges(spark):
    raw = spark.createDataFrame([
        ("P1", "01/05/2026", "03/05/2026", 2026, "SP", " acme pesquisas ", "1", "Governador", "N", "800", "1.000,00"),
        ("P1", "02/05/2026", "03/05/2026", 2026, "SP", "Acme Pesquisas", "1", "Governador", "n", "1.200", "-5"),
        ("P1", "02/05/2026", "03/05/2026", 2026, "SP", "Acme Pesquisas", "1", "Governador", "n", "1.200", "-5"),
        ("P2", "10/05/2026", "99/99/2026", 2026, "BR", "Beta", "2", "Presidente", "S", "0", "R$ 5"),
    ], REGISTRY)
    out = {r["protocolo"]: r for r in E.registry_clean(raw).collect()}
    assert len(out) == 2
    assert out["P1"]["firm"] == "ACME PESQUISAS" and out["P1"]["sample"] == 1200.0 and out["P1"]["cost"] is None
    assert out["P1"]["level"] == "state" and out["P1"]["self_funded"] is False
    assert out["P2"]["sample"] is None and out["P2"]["published"] is None and out["P2"]["level"] == "presidential"
    assert out["P2"]["self_funded"] is True


def test_concentration_hhi(spark):
    clean = spark.createDataFrame(
        [("A", "state")] * 3 + [("B", "state")], "firm string, level string")
    rows = {r["level"]: r for r in E.concentration(clean).collect()}
    assert rows["all"]["top1_pct"] == 75.0 and rows["all"]["hhi"] == 6250 and rows["all"]["n_firms"] == 2


def test_field_end_parsing_and_names(spark):
    df = spark.createDataFrame([
        ("14 mar 2026", 2026), ("12–14 mar", 2025), ("12-14 abr", 2026), ("2026-03-02", 2026),
        ("02/03/2026", 2026), ("31 fev 2026", 2026), ("junk", 2026), (None, 2026)], "t string, y int")
    got = [r[0] for r in df.select(E.field_end_date(F.col("t"), F.col("y"))).collect()]
    assert got == [dt.date(2026, 3, 14), dt.date(2025, 3, 14), dt.date(2026, 4, 14), dt.date(2026, 3, 2),
                   dt.date(2026, 3, 2), None, None, None]
    # Candidate names below are made up for the test.
    names = spark.createDataFrame([("  MARIA  DA silva (ABC)",), ("João dos Santos",)], "c string")
    name, party = E.split_name(F.col("c"))
    rows = names.select(E.title_case_name(name).alias("n"), party.alias("p")).collect()
    assert [tuple(r) for r in rows] == [("Maria da Silva", "ABC"), ("João dos Santos", None)]
    slugs = names.select(E.slug(name)).collect()
    assert [r[0] for r in slugs] == ["maria-da-silva", "joao-dos-santos"]


def test_first_round_average_and_leader(spark):
    # Made-up readings: two candidates, anchor 2026-06-30.
    rows = []
    for i, d in enumerate(["30 jun 2026", "20 jun 2026", "10 jun 2026"]):
        rows.append(("BR", f"m{i}", "Inst", d, 2026, "presidente", "1º turno - cenário 1", "Ana Lima", "AAA", 40.0 + i))
        rows.append(("BR", f"m{i}", "Inst", d, 2026, "presidente", "1º turno - cenário 1", "Beto Reis", "BBB", 30.0))
    rows.append(("BR", "old", "Inst", "10 mar 2026", 2026, "presidente", "1º turno - cenário 1", "Ana Lima", "AAA", 35.0))
    raw = spark.createDataFrame(rows, READINGS)
    out = {r["candidate"]: r for r in E.first_round_average(E.readings_clean(raw)).collect()}
    assert out["Ana Lima"]["mean"] == 41.0 and out["Ana Lima"]["delta"] == 6.0 and out["Ana Lima"]["leader"]
    assert out["Ana Lima"]["last_pct"] == 40.0 and out["Ana Lima"]["n"] == 3
    assert out["Beto Reis"]["delta"] is None and not out["Beto Reis"]["leader"]


def test_runoff_needs_exactly_two_rows(spark):
    raw = spark.createDataFrame([
        ("SP", "a", "Inst", "10 mai 2026", 2026, "governador", "2º turno", "Ana", None, 55.04),
        ("SP", "a", "Inst", "10 mai 2026", 2026, "governador", "2º turno", "Beto", None, 44.96),
        ("SP", "b", "Inst", "10 mai 2026", 2026, "governador", "2º turno", "Ana", None, 50.0),
        ("SP", "b", "Inst", "10 mai 2026", 2026, "governador", "2º turno", "Beto", None, 40.0),
        ("SP", "c", "Inst", "20 mai 2026", 2026, "governador", "2º turno", "Ana", None, 50.0),
        ("SP", "c", "Inst", "20 mai 2026", 2026, "governador", "2º turno", "Beto", None, 40.0),
        ("SP", "c", "Inst", "20 mai 2026", 2026, "governador", "2º turno", "Caio", None, 10.0),
    ], READINGS)
    out = E.latest_runoffs(E.readings_clean(raw)).collect()
    assert len(out) == 1 and out[0]["medicao_id"] == "a" and out[0]["cand_a"] == "Ana" and out[0]["pct_a"] == 55.0


def test_age_bands_keep_empty_bands(spark):
    roll = spark.createDataFrame([("16 anos", 10), ("Inválido", 10), ("100 anos ou mais", None)],
                                 "faixa_etaria string, qt_eleitores bigint")
    out = [tuple(r) for r in E.age_bands(roll).orderBy("position").collect()]
    assert out[0] == (1, "16–17", 10, 50.0) and len(out) == 7 and out[6] == (7, "70+", 0, 0.0)
