"""Job-radar row rules on hand-made postings."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitrine.plans import radar as R


def test_seniority_first_rule_wins(spark):
    df = spark.createDataFrame([("Estagiário de Dados",), ("Engenheiro de Dados SÊNIOR",), ("Data Engineer Jr",),
                                ("Tech Lead Senior",), ("Analista",)], "title string")
    got = [r[0] for r in df.select(R.seniority(F.col("title"))).collect()]
    assert got == ["intern", "senior", "junior", "senior", "unspecified"]


def test_contract_from_field_then_text(spark):
    df = spark.createDataFrame([("CLT", "x", ""), ("Full-time contractor", "x", ""), (None, "Vaga PJ", "remoto"),
                                (None, "Data", "regime CLT"), (None, "Data", "nada")],
                               "contract_raw string, title string, description string")
    got = [r[0] for r in R.with_text(df).select(R.contract_type(F.col("contract_raw"), F.col("_text"))).collect()]
    assert got == ["employee", "employee", "contractor", "employee", "unspecified"]


def test_salary_structured_then_text(spark):
    schema = "salary struct<min: double, max: double, currency: string>, description string, title string"
    df = spark.createDataFrame([
        ((9000.0, 7000.0, None), "x", "t"),
        (None, "Salário: R$ 8.000,00 a R$ 10.000,00 por mês", "t"),
        (None, "Remuneração R$ 5.500", "t"),
        (None, "Vale-refeição R$ 800", "t")], schema)
    rows = R.with_text(df).select(*R.salary_columns(F.col("salary"), F.col("_desc"))).collect()
    assert tuple(rows[0]) == (7000.0, 9000.0, "BRL", "structured")
    assert tuple(rows[1]) == (8000.0, 10000.0, "BRL", "text")
    assert tuple(rows[2]) == (5500.0, 5500.0, "BRL", "text")
    assert tuple(rows[3]) == (None, None, None, None)


def test_skill_tags_in_taxonomy_order(spark):
    rules = spark.createDataFrame([("spark", 2, ["\\bspark\\b", "pyspark"], None), ("python", 1, ["\\bpython\\b"], None),
                                   ("SQL", 3, ["\\bSQL\\b"], None)],
                                  "tag string, position int, patterns array<string>, tool string")
    df = spark.createDataFrame([("Dev", "PySpark e Python; sql"), ("Dev", "sparkling pythonic")],
                               "title string, description string")
    got = [r[0] for r in R.with_text(df).select(R.skill_tagger(rules)).collect()]
    assert got == [["python", "spark", "SQL"], []]


def test_second_salary_amount_within_25_characters(spark):
    from vitrine.functions.text import ci_extract
    # Made-up posting texts for the test.
    texts = {"Salário: R$ 5.000 (bruto por mês) até R$ 7.000": ("5.000", "7.000"),
             "salario R$ 1.000 – R$ 2.000": ("1.000", "2.000"), "Faixa salarial de R$ 900 a R$1.100,50": ("900", "1.100,50"),
             "Salário R$ 5.000. Vale refeição de R$ 900": ("5.000.", ""), "bônus de R$ 900": ("", ""),
             "Remuneração R$ 3.000 mais um texto que é longo demais e R$ 900": ("3.000", "")}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", *[ci_extract(df["t"], R.SALARY_TEXT, g) for g in (1, 2)]).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == texts


def test_weekly_counts_tag_each_posting_once(spark):
    # Made-up postings, the second without any skill.
    raw = spark.createDataFrame(
        [("portal", "1", "a", "Data Engineer", "Airflow e SQL", "2026-W20", "t1"),
         ("portal", "2", "a", "Data Engineer", "nada", "2026-W20", "t1"),
         ("portal", "3", "a", "Data Engineer", "airflow", "2026-W21", "t1")],
        "source string, job_id string, company_slug string, title string, description string, snapshot_week string, _ingest_ts string")
    for name, kind in [("location", "string"), ("city", "string"), ("country", "string"), ("company", "string"),
                       ("url", "string"), ("published", "string"), ("contract_raw", "string"), ("matched_term", "string"),
                       ("is_remote", "boolean"), ("is_pull_request", "boolean"),
                       ("salary", "struct<min: double, max: double, currency: string>")]:
        raw = raw.withColumn(name, F.lit(None).cast(kind))
    rules = spark.createDataFrame([("flow", 1, ["airflow"], None), ("query", 2, [r"\bsql\b"], None)],
                                  "tag string, position int, patterns array<string>, tool string")
    weekly = R.weekly_tag_counts(R.clean_postings_wide(raw, rules))
    assert {tuple(r) for r in weekly.collect()} == {("2026-W20", "flow", 1), ("2026-W20", "query", 1), ("2026-W21", "flow", 1)}
    plan = weekly._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("(?U)airflow") == 1 and plan.count("lower(concat(") == 1
