"""Election jobs: the poll registry, the voter roll and the poll measurement panel.

Three raw inputs feed these reports:

* the poll registry, a text extract with one row per registration (a
  protocol can be registered again with an amended sample);
* the voter roll, voters per municipality and profile;
* poll readings, one row per poll scenario and candidate.

Every report starts from a clean layer (:func:`registry_clean`,
:func:`readings_clean`) and aggregates with hash aggregates that combine
map-side, so a firm or a front-runner holding a large share of the rows never
lands whole in one task.  Windows only run over already aggregated frames
(one row per firm, candidate or state).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.numeric import round_half_away
from vitrine.functions.text import collapse_ws, slug, title_case_name
from vitrine.operators.core import keep_first, top_k, top_k_per_group
from vitrine.session import scratch_path
from vitrine.sources.snapshots import replace_table
from vitrine.sources.tables import read_table

# The 27 federative units (26 states and the federal district).
STATES = ["AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT", "PA",
          "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO"]

# Voter-roll codes that are not states: voters abroad and in transit.
NON_STATES = ["ZZ", "VT"]

# Portuguese month abbreviations, January to December.
PT_MONTHS = ["jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez"]

# Fixed voter age bands (inclusive bounds; None is open-ended).
AGE_BANDS = [("16–17", 16, 17), ("18–24", 18, 24), ("25–34", 25, 34), ("35–44", 35, 44),
             ("45–59", 45, 59), ("60–69", 60, 69), ("70+", 70, None)]


# ---------------------------------------------------------------- registry

def locale_number(text: Column) -> Column:
    """Registry number: '.' removed, ',' as decimal point; unreadable text gives null."""
    cleaned = F.replace(F.replace(F.trim(text), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(cleaned.rlike(r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), cleaned.try_cast("double"))


def br_date(text: Column) -> Column:
    """``dd/mm/yyyy`` text as a date; invalid text gives null."""
    t = F.trim(text)
    return F.when(t.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(
        F.concat_ws("-", F.split_part(t, F.lit("/"), F.lit(3)),
                    F.lpad(F.split_part(t, F.lit("/"), F.lit(2)), 2, "0"),
                    F.lpad(F.split_part(t, F.lit("/"), F.lit(1)), 2, "0")), "yyyy-MM-dd"))


def registry_clean(raw: DataFrame) -> DataFrame:
    """One typed row per protocol: the latest registration, with range rules applied.

    Exact repeats collapse first (map-side); the window then orders the few
    registrations of one protocol.
    """
    latest = keep_first(raw, ["protocolo"], [
        br_date(F.col("dt_registro")).desc_nulls_last(),
        F.col("qt_entrevistado").asc_nulls_last(),
        F.col("dt_divulgacao").asc_nulls_last(), F.col("vr_pesquisa").asc_nulls_last(),
        F.col("empresa").asc_nulls_last(), F.col("uf").asc_nulls_last(),
        F.col("cargo").asc_nulls_last(), F.col("propria").asc_nulls_last(),
        F.col("cnpj_empresa").asc_nulls_last(), F.col("nr_ano").asc_nulls_last()])
    sample = locale_number(F.col("qt_entrevistado"))
    cost = locale_number(F.col("vr_pesquisa"))
    uf = F.trim("uf")
    cargo = F.trim("cargo")
    return latest.select(
        F.trim("protocolo").alias("protocolo"),
        uf.alias("uf"),
        F.upper(F.trim("empresa")).alias("firm"),
        cargo.alias("cargo"),
        br_date(F.col("dt_divulgacao")).alias("published"),
        F.when(sample >= 1, sample).alias("sample"),
        F.when(cost >= 0, cost).alias("cost"),
        F.coalesce(F.upper(F.trim("propria")) == "S", F.lit(False)).alias("self_funded"),
        F.when((uf == "BR") | (F.lower(cargo) == "presidente"), F.lit("presidential"))
         .otherwise(F.lit("state")).alias("level"))


def poll_registry_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry_clean(read_table(spark, base_dir, "poll_registry"))


def publish_registry(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Replace the clean registry and, next to it, the counts of values that the rules nulled; return the registry."""
    root = root or scratch_path(spark, "poll-registry")
    raw = read_table(spark, base_dir, "poll_registry")
    replace_table(nulled_values(raw), f"{root}/report")
    return replace_table(registry_clean(raw), f"{root}/polls")


def nulled_values(raw: DataFrame) -> DataFrame:
    """How many samples, costs and dates of the kept rows are filled but unusable."""
    kept = keep_first(raw, ["protocolo"], [br_date(F.col("dt_registro")).desc_nulls_last(),
                                           F.col("qt_entrevistado").asc_nulls_last()])
    nulled = kept.select(
        (F.trim(F.coalesce("qt_entrevistado", F.lit(""))) != "").alias("has_sample"),
        (F.trim(F.coalesce("vr_pesquisa", F.lit(""))) != "").alias("has_cost"),
        (F.trim(F.coalesce("dt_divulgacao", F.lit(""))) != "").alias("has_date"),
        locale_number(F.col("qt_entrevistado")).alias("s"), locale_number(F.col("vr_pesquisa")).alias("c"),
        br_date(F.col("dt_divulgacao")).alias("d"))
    return nulled.agg(
        F.count_if(F.col("has_sample") & ~F.coalesce(F.col("s") >= 1, F.lit(False))).alias("sample_nulled"),
        F.count_if(F.col("has_cost") & ~F.coalesce(F.col("c") >= 0, F.lit(False))).alias("cost_nulled"),
        F.count_if(F.col("has_date") & F.col("d").isNull()).alias("date_nulled"))


def _with_all_level(df: DataFrame) -> DataFrame:
    """Each row twice: under its own level and under 'all'."""
    return df.withColumn("level", F.explode(F.array(F.col("level"), F.lit("all"))))


def _money_sum(c: str) -> Column:
    """Sum of money as decimals, so the result does not depend on row order."""
    return F.sum(F.coalesce(F.col(c), F.lit(0.0)).cast("decimal(22,2)")).cast("double")


def registry_profile(clean: DataFrame) -> DataFrame:
    """Volume, firms, spend, typical sample, date range and peak month per level and overall."""
    rows = _with_all_level(clean)
    main = rows.groupBy("level").agg(
        F.count(F.lit(1)).alias("n_polls"),
        F.count_distinct("firm").alias("n_firms"),
        _money_sum("cost").alias("_spend"),
        F.median("sample").alias("_median_sample"),
        F.avg(F.when(F.col("cost") > 0, F.col("cost"))).alias("_mean_cost"),
        F.max("sample").alias("max_sample"),
        F.max("cost").alias("max_cost"),
        F.min("published").alias("first_published"),
        F.max("published").alias("last_published"))
    months = (rows.filter(F.col("published").isNotNull())
              .groupBy("level", F.date_format("published", "yyyy-MM").alias("month"))
              .agg(F.count(F.lit(1)).alias("n")))
    peak = months.groupBy("level").agg(
        F.min_by(F.struct("month", "n"), F.struct(-F.col("n"), F.col("month"))).alias("_peak"))
    out = main.join(peak, "level", "left")
    return out.select(
        "level", "n_polls", "n_firms",
        round_half_away(F.col("_spend"), 2).alias("spend"),
        F.floor("_median_sample").cast("bigint").alias("median_sample"),
        round_half_away(F.col("_mean_cost"), 2).alias("mean_cost"),
        "max_sample", "max_cost", "first_published", "last_published",
        F.col("_peak.month").alias("peak_month"),
        F.col("_peak.n").alias("peak_n"),
        F.when(F.col("_spend") == 0, F.lit(None).cast("double")).otherwise(
            round_half_away(F.col("n_polls") / (F.col("_spend") / 1e6), 2)).alias("polls_per_million"))


def poll_registry_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry_profile(poll_registry_clean(spark, base_dir))


def concentration(clean: DataFrame) -> DataFrame:
    """Top-1 and top-5 firm shares and the Herfindahl index, per level and overall."""
    per_firm = _with_all_level(clean).groupBy("level", "firm").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("level").orderBy(F.col("k").desc(), F.col("firm").asc_nulls_last())
    ranked = per_firm.withColumn("_pos", F.row_number().over(w))
    per_level = ranked.groupBy("level").agg(
        F.sum("k").alias("n"),
        F.count(F.lit(1)).alias("n_firms"),
        F.max("k").alias("_top1"),
        F.sum(F.when(F.col("_pos") <= 5, F.col("k"))).alias("_top5"),
        F.sum(F.col("k") * F.col("k")).alias("_sum_sq"))
    n = F.col("n").cast("double")
    return per_level.select(
        "level", "n", "n_firms",
        round_half_away(F.col("_top1") / n * 100.0, 1).alias("top1_pct"),
        round_half_away(F.col("_top5") / n * 100.0, 1).alias("top5_pct"),
        round_half_away(F.col("_sum_sq") / (n * n) * 10000.0, 0).cast("bigint").alias("hhi"))


def pollster_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    return concentration(poll_registry_clean(spark, base_dir))


def firm_ranking(clean: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` firms with the most registered polls, with their spend."""
    per_firm = clean.groupBy("firm").agg(
        F.count(F.lit(1)).alias("n"), _money_sum("cost").alias("_spend"))
    ranked = top_k(per_firm, [F.col("n").desc(), F.col("firm").asc_nulls_last()], k)
    return ranked.select(F.col("rank").cast("int"), "firm", "n",
                         round_half_away(F.col("_spend"), 2).alias("spend"))


def top_pollsters(spark: SparkSession, base_dir: str) -> DataFrame:
    return firm_ranking(poll_registry_clean(spark, base_dir))


def firms_per_state(clean: DataFrame, k: int = 5) -> DataFrame:
    """Per state: its ``k`` most active firms, the state's poll count and median sample."""
    states = clean.filter(F.col("uf") != "BR")
    per_state = states.groupBy("uf").agg(
        F.count(F.lit(1)).alias("n_state"),
        F.floor(F.median("sample")).cast("bigint").alias("median_sample"))
    per_firm = states.groupBy("uf", "firm").agg(F.count(F.lit(1)).alias("n"))
    top = top_k_per_group(per_firm, ["uf"], [F.col("n").desc(), F.col("firm").asc_nulls_last()], k)
    return (top.join(per_state, "uf")
            .select("uf", F.col("position").cast("int"), "firm", "n", "n_state", "median_sample"))


def pollsters_per_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return firms_per_state(poll_registry_clean(spark, base_dir))


def monthly_counts(clean: DataFrame) -> DataFrame:
    """Registered polls per publication month and level, with 'all' totals."""
    dated = _with_all_level(clean.filter(F.col("published").isNotNull()))
    return dated.groupBy(F.date_format("published", "yyyy-MM").alias("month"), "level").agg(
        F.count(F.lit(1)).alias("n"))


def polls_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_counts(poll_registry_clean(spark, base_dir))


def _domestic(roll: DataFrame) -> DataFrame:
    return roll.filter(~F.col("uf").isin(*NON_STATES))


def per_million_voters(clean: DataFrame, roll: DataFrame, k: int = 14) -> DataFrame:
    """States ranked by registered polls per million voters."""
    polls = clean.filter(F.col("uf") != "BR").groupBy("uf").agg(F.count(F.lit(1)).alias("polls"))
    voters = _domestic(roll).groupBy("uf").agg(
        F.sum(F.coalesce("qt_eleitores", F.lit(0))).alias("voters")).filter(F.col("voters") > 0)
    joined = polls.join(voters, "uf").withColumn(
        "per_million", round_half_away(F.col("polls") / F.col("voters").cast("double") * 1e6, 2))
    ranked = top_k(joined, [F.col("per_million").desc(), F.col("uf").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "uf", "polls", "voters", "per_million")


def polls_per_million_voters(spark: SparkSession, base_dir: str) -> DataFrame:
    return per_million_voters(poll_registry_clean(spark, base_dir),
                              read_table(spark, base_dir, "voter_roll"))


# ---------------------------------------------------------------- voter roll

PROFILE_DIMENSIONS = ["genero", "grau_instrucao", "cor_raca", "obrigatoriedade"]


def voter_profile_report(roll: DataFrame) -> DataFrame:
    """Voters and share per profile dimension and per state, plus summary totals.

    The raw roll is first reduced to one row per profile and state (a hash
    aggregate that combines map-side); the dimensions are then stacked with
    one ``inline`` and aggregated again, so the roll is scanned once.
    """
    q = F.coalesce(F.col("qt_eleitores"), F.lit(0))
    cube = roll.groupBy("uf", *PROFILE_DIMENSIONS).agg(
        F.sum(q).alias("n"),
        F.sum(F.coalesce("qt_biometria", F.lit(0))).alias("bio"),
        F.sum(F.coalesce("qt_deficiencia", F.lit(0))).alias("dis"))
    domestic = ~F.col("uf").isin(*NON_STATES)
    entries = [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("label"), F.col("n").alias("n"))
               for d in PROFILE_DIMENSIONS]
    entries.append(F.struct(F.lit("uf").alias("dimension"), F.col("uf").alias("label"),
                            F.when(domestic, F.col("n")).alias("n")))
    stacked = cube.select(F.inline(F.array(*entries)))
    stacked = stacked.filter((F.col("dimension") != "uf") | F.col("n").isNotNull())
    dims = stacked.groupBy("dimension", "label").agg(F.sum("n").alias("n"))
    dims = dims.withColumn("pct", round_half_away(F.try_divide(
        F.col("n") * 100.0, F.sum("n").over(Window.partitionBy("dimension")).cast("double")), 1))
    totals = cube.agg(F.sum("n").alias("total"),
                      F.sum(F.when(F.col("uf") == "ZZ", F.col("n")).otherwise(0)).alias("abroad"),
                      F.sum("bio").alias("biometric"), F.sum("dis").alias("disabled"))
    summary = totals.select(F.inline(F.array(*[
        F.struct(F.lit("summary").alias("dimension"), F.lit(name).alias("label"),
                 F.col(name).cast("bigint").alias("n"),
                 round_half_away(F.try_divide(F.col(name) * 100.0, F.col("total").cast("double")), 1)
                 .alias("pct"))
        for name in ["total", "abroad", "biometric", "disabled"]])))
    return dims.select("dimension", "label", F.col("n").cast("bigint").alias("n"), "pct").unionByName(summary)


def voter_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return voter_profile_report(read_table(spark, base_dir, "voter_roll"))


def age_band(age: Column) -> Column:
    """Band label of an age, or null outside every band."""
    out = F.lit(None).cast("string")
    for label, lo, hi in reversed(AGE_BANDS):
        cond = (age >= lo) if hi is None else age.between(lo, hi)
        out = F.when(cond, F.lit(label)).otherwise(out)
    return out


def age_bands(roll: DataFrame) -> DataFrame:
    """Voters per fixed age band, empty bands kept, shares over all voters."""
    age = F.regexp_extract("faixa_etaria", r"(\d+)", 1)
    per_band = (roll.select(age_band(F.when(age != "", age.cast("int"))).alias("band"),
                            F.coalesce("qt_eleitores", F.lit(0)).alias("q"))
                .groupBy("band").agg(F.sum("q").alias("n")))
    spark = roll.sparkSession
    bands = spark.createDataFrame([(i + 1, b[0]) for i, b in enumerate(AGE_BANDS)], "position int, band string")
    # Unbanded voters stay as a row with a null band so they count in the total.
    joined = bands.join(per_band, "band", "full_outer")
    total = F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy(F.lit(1)))
    out = joined.withColumn("pct", round_half_away(F.try_divide(
        F.coalesce("n", F.lit(0)) * 100.0, total.cast("double")), 1))
    return (out.filter(F.col("position").isNotNull())
            .select("position", "band", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "pct"))


def voter_age_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return age_bands(read_table(spark, base_dir, "voter_roll"))


def heat_levels(roll: DataFrame) -> DataFrame:
    """A 0-4 level per state from min-max scaled log10 of its voters; -1 with none."""
    spark = roll.sparkSession
    universe = spark.createDataFrame([(s,) for s in STATES], "uf string")
    totals = roll.groupBy("uf").agg(F.sum(F.coalesce("qt_eleitores", F.lit(0))).alias("total"))
    joined = universe.join(totals, "uf", "left").withColumn("total", F.coalesce("total", F.lit(0)).cast("bigint"))
    lg = F.when(F.col("total") > 0, F.log10(F.col("total").cast("double")))
    everyone = Window.partitionBy(F.lit(1))
    scaled = (joined.withColumn("_lg", lg)
              .withColumn("_lo", F.min("_lg").over(everyone))
              .withColumn("_hi", F.max("_lg").over(everyone)))
    frac = (F.col("_lg") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
    level = (F.when(F.col("_lg").isNull(), F.lit(-1))
             .when(F.col("_hi") == F.col("_lo"), F.lit(0))
             .otherwise(F.floor(frac * 4 + 0.5)).cast("int"))
    return scaled.select("uf", "total", level.alias("level"), F.col("_lg").isNull().alias("no_sample"))


def state_heat_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return heat_levels(read_table(spark, base_dir, "voter_roll"))


# ---------------------------------------------------------------- poll readings

def field_end_date(dt_fim: Column, year: Column) -> Column:
    """Parse a printed field end date.

    Accepted: ``d mmm yyyy`` with Portuguese month abbreviations; a range
    ``d1–d2 mmm`` (day d2, year from ``year``); ``yyyy-mm-dd``; ``dd/mm/yyyy``.
    Anything else gives null.
    """
    t = F.lower(F.trim(dt_fim))
    months = F.array(*[F.lit(m) for m in PT_MONTHS])
    single = r"^(\d{1,2})\s+([a-zç]{3})\.?\s+(\d{4})$"
    ranged = r"^\d{1,2}\s*[–-]\s*(\d{1,2})\s+([a-zç]{3})\.?$"

    def ymd(y: Column, m: Column, d: Column) -> Column:
        return F.try_to_date(F.format_string("%04d-%02d-%02d", y, m, d), "yyyy-MM-dd")

    def month_no(expr: str) -> Column:
        return F.array_position(months, F.regexp_extract(t, expr, 2))

    single_d = ymd(F.regexp_extract(t, single, 3).cast("int"), month_no(single),
                   F.regexp_extract(t, single, 1).cast("int"))
    ranged_d = ymd(year, month_no(ranged), F.regexp_extract(t, ranged, 1).cast("int"))
    return (F.when(t.rlike(single) & (month_no(single) > 0), single_d)
            .when(t.rlike(ranged) & (month_no(ranged) > 0), ranged_d)
            .when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
            .when(t.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), br_date(t)))


NAME_WITH_PARTY = r"^\s*(.*?)\s*\(\s*([^()]*?)\s*\)\s*$"


def split_name(candidato: Column) -> tuple[Column, Column]:
    """``Name (PARTY)`` → (name, party); other names → (name, null)."""
    has = candidato.rlike(NAME_WITH_PARTY)
    name = F.when(has, F.regexp_extract(candidato, NAME_WITH_PARTY, 1)).otherwise(candidato)
    party = F.when(has, F.regexp_extract(candidato, NAME_WITH_PARTY, 2))
    return name, party


def scenario_round(cenario: Column) -> Column:
    c = F.trim(cenario)
    return (F.when(c.startswith("1º turno"), F.lit(1))
            .when(c.startswith("2º turno"), F.lit(2)).cast("int"))


def _parsed_readings(raw: DataFrame) -> DataFrame:
    name, bracket_party = split_name(F.col("candidato"))
    return raw.select(
        "uf", "medicao_id", "instituto",
        field_end_date(F.col("dt_fim"), F.col("ano")).alias("field_end"),
        "ano", "cargo", "cenario",
        scenario_round(F.col("cenario")).alias("round"),
        title_case_name(name).alias("candidate"),
        F.coalesce(F.col("partido"), bracket_party).alias("party"),
        "pct")


def _readings_rules() -> list[tuple[str, Column]]:
    return [("null_date", F.col("field_end").isNull()),
            ("null_pct", F.col("pct").isNull()),
            ("pct_out_of_range", (F.col("pct") < 0) | (F.col("pct") > 100)),
            ("blank_candidate", F.coalesce(F.col("candidate"), F.lit("")) == "")]


def readings_clean(raw: DataFrame) -> DataFrame:
    """Typed poll readings with one spelling per candidate; unusable rows dropped."""
    parsed = _parsed_readings(raw)
    bad = F.lit(False)
    for _, cond in _readings_rules():
        bad = bad | F.coalesce(cond, F.lit(False))
    return parsed.filter(~bad)


def poll_readings_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings_clean(read_table(spark, base_dir, "poll_readings"))


def publish_readings(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Replace the clean panel and, next to it, the counts of dropped rows; return the panel."""
    root = root or scratch_path(spark, "poll-readings")
    raw = read_table(spark, base_dir, "poll_readings")
    replace_table(dropped_readings(raw), f"{root}/report")
    return replace_table(readings_clean(raw), f"{root}/readings")


def dropped_readings(raw: DataFrame) -> DataFrame:
    """Rows dropped by each rule; a row counts for the first rule it fails."""
    parsed = _parsed_readings(raw)
    reason = F.lit(None).cast("string")
    for name, cond in reversed(_readings_rules()):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(reason)
    return (parsed.select(reason.alias("rule")).filter(F.col("rule").isNotNull())
            .groupBy("rule").agg(F.count(F.lit(1)).alias("dropped")))


def _days(d: Column) -> Column:
    return F.datediff(d, F.lit("1970-01-01").cast("date"))


def first_round_average(clean: DataFrame, days: int = 90, min_rows: int = 3, floor: float = 3.0) -> DataFrame:
    """Recent first-round mean per candidate and contest, change on the prior window, leader flag.

    The contest anchors come from a small aggregate joined back (AQE turns the
    join into a broadcast when the anchor table is small).  The per-candidate
    aggregate then combines partial results map-side, so one front-runner
    with many readings is not gathered into a single task.
    """
    r1 = clean.filter(F.col("round") == 1)
    anchors = r1.groupBy("uf", "cargo").agg(F.max("field_end").alias("anchor"))
    rows = r1.join(anchors, ["uf", "cargo"])
    age = F.datediff(F.col("anchor"), F.col("field_end"))
    recent = (age >= 0) & (age < days)
    prior = (age >= days) & (age < 2 * days)
    last_key = F.struct(-_days(F.col("field_end")), -F.col("pct"), F.col("medicao_id"))
    per = rows.groupBy("uf", "cargo", "anchor", "candidate").agg(
        F.count_if(recent).alias("n"),
        F.avg(F.when(recent, F.col("pct"))).alias("_mean"),
        F.avg(F.when(prior, F.col("pct"))).alias("_prior"),
        F.mode(F.when(recent, F.col("party")), True).alias("party"),
        F.min_by(F.when(recent, F.struct(F.col("pct").alias("pct"), F.col("instituto").alias("firm"),
                                          F.col("field_end").alias("date"))),
                 F.when(recent, last_key)).alias("_last"))
    mean = round_half_away(F.col("_mean"), 1)
    kept = per.filter((F.col("n") >= min_rows) & (mean >= floor)).withColumn("mean", mean)
    w = Window.partitionBy("uf", "cargo").orderBy(F.col("mean").desc(), F.col("candidate").asc())
    return kept.select(
        "uf", "cargo", "anchor", "candidate", "party", "mean",
        round_half_away(F.col("mean") - F.col("_prior"), 1).alias("delta"),
        "n",
        F.col("_last.pct").alias("last_pct"), F.col("_last.firm").alias("last_firm"),
        F.col("_last.date").alias("last_date"),
        (F.row_number().over(w) == 1).alias("leader"))


def poll_first_round(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_round_average(poll_readings_clean(spark, base_dir))


def latest_runoffs(clean: DataFrame, year: int = 2026) -> DataFrame:
    """Latest two-candidate runoff reading per contest and candidate pair.

    A measurement's two sides come from ``min_by`` / ``max_by`` over its rows,
    so no measurement is ever collected into a list.
    """
    r2 = clean.filter((F.col("round") == 2) & (F.col("ano") == year))
    side_key = F.struct(-F.col("pct"), F.col("candidate"), F.col("party"))
    side = F.struct(F.col("candidate").alias("cand"), F.col("party").alias("party"), F.col("pct").alias("pct"),
                    F.col("field_end").alias("field_end"), F.col("instituto").alias("instituto"))
    per = (r2.groupBy("uf", "cargo", "medicao_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(side, side_key).alias("a"),
        F.max_by(side, side_key).alias("b"))
        .filter(F.col("_n") == 2))
    per = per.select("uf", "cargo", "medicao_id", "a", "b",
                     F.least("a.cand", "b.cand").alias("_p1"), F.greatest("a.cand", "b.cand").alias("_p2"))
    best = per.groupBy("uf", "cargo", "_p1", "_p2").agg(
        F.min_by(F.struct("medicao_id", "a", "b"),
                 F.struct(-_days(F.col("a.field_end")), F.col("medicao_id"))).alias("m"))
    return best.select(
        "uf", "cargo", F.col("m.medicao_id").alias("medicao_id"),
        F.col("m.a.field_end").alias("field_end"), F.col("m.a.instituto").alias("instituto"),
        F.col("m.a.cand").alias("cand_a"), F.col("m.a.party").alias("party_a"),
        round_half_away(F.col("m.a.pct"), 1).alias("pct_a"),
        F.col("m.b.cand").alias("cand_b"), F.col("m.b.party").alias("party_b"),
        round_half_away(F.col("m.b.pct"), 1).alias("pct_b"))


def poll_runoff_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_runoffs(poll_readings_clean(spark, base_dir))


def panorama(clean: DataFrame, floor: float = 3.0) -> DataFrame:
    """Every candidate with a reading of at least ``floor`` percent, any round."""
    rows = clean.filter(F.col("pct") >= floor)
    return rows.groupBy("uf", "cargo", "candidate").agg(
        F.mode("party", True).alias("party"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct("medicao_id").alias("n_measurements"),
        F.max("field_end").alias("last_date"))


def candidate_panorama(spark: SparkSession, base_dir: str) -> DataFrame:
    return panorama(poll_readings_clean(spark, base_dir))


def monthly_pivot(clean: DataFrame, kept: DataFrame) -> DataFrame:
    """Month × candidate mean first-round support for the kept candidates (long form)."""
    rows = clean.filter(F.col("round") == 1).join(
        kept.select("uf", "cargo", "candidate"), ["uf", "cargo", "candidate"], "left_semi")
    return rows.groupBy("uf", "cargo", F.date_format("field_end", "yyyy-MM").alias("month"), "candidate").agg(
        round_half_away(F.avg("pct"), 1).alias("mean"))


def candidate_monthly_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = poll_readings_clean(spark, base_dir)
    return monthly_pivot(clean, first_round_average(clean))


def leader_margins(first_round: DataFrame) -> DataFrame:
    """Leader, runner-up, margin and map intensity per contest."""
    w = Window.partitionBy("uf", "cargo").orderBy(F.col("mean").desc(), F.col("candidate").asc())
    ranked = first_round.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= 2)
    per = ranked.groupBy("uf", "cargo").agg(
        F.max(F.when(F.col("_pos") == 1, F.col("candidate"))).alias("leader"),
        F.max(F.when(F.col("_pos") == 1, F.col("mean"))).alias("leader_mean"),
        F.max(F.when(F.col("_pos") == 2, F.col("candidate"))).alias("runner_up"),
        F.max(F.when(F.col("_pos") == 2, F.col("mean"))).alias("runner_mean"))
    margin = round_half_away(F.coalesce(F.col("leader_mean") - F.col("runner_mean"), F.col("leader_mean")), 1)
    return per.withColumn("margin", margin).withColumn(
        "heat", round_half_away(F.lit(0.12) + F.lit(0.76) * F.least(F.lit(1.0), F.col("margin") / 30.0), 4))


def state_leader_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    return leader_margins(poll_first_round(spark, base_dir))


def name_variants(raw: DataFrame) -> DataFrame:
    """Display name, party, slug and compact slug for every distinct raw spelling."""
    spellings = raw.select("candidato").distinct()
    name, party = split_name(F.col("candidato"))
    s = slug(name)
    return spellings.select("candidato", title_case_name(name).alias("display"), party.alias("party"),
                            s.alias("slug"), F.replace(s, F.lit("-"), F.lit("")).alias("compact"))


def candidate_name_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    return name_variants(read_table(spark, base_dir, "poll_readings"))


def readings_quality(raw: DataFrame) -> DataFrame:
    """One finding per field rule over the raw readings: examined, violations, passed."""
    blank_dt = F.coalesce(F.trim("dt_fim"), F.lit("")) == ""
    parsed = field_end_date(F.col("dt_fim"), F.col("ano"))
    row_checks = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(F.trim("candidato"), F.lit("")) == "").alias("required_candidate"),
        F.count_if(blank_dt).alias("required_date"),
        F.count_if(~blank_dt).alias("dated_rows"),
        F.count_if(~blank_dt & parsed.isNull()).alias("unparsed_date"),
        F.count_if(F.col("pct").isNull()).alias("pct_null"),
        F.count(F.col("pct")).alias("pct_rows"),
        F.count_if((F.col("pct") < 0) | (F.col("pct") > 100)).alias("pct_out_of_range"))
    per_measure = raw.groupBy("medicao_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(scenario_round(F.col("cenario")) == 2).alias("runoff"),
        F.sum("pct").alias("total"))
    measure_checks = per_measure.agg(
        F.count_if(F.col("runoff")).alias("runoffs"),
        F.count_if(F.col("runoff") & (F.col("n") != 2)).alias("runoff_not_two"),
        F.count(F.lit(1)).alias("measurements"),
        F.count_if(F.col("total") > 100.5).alias("sum_over_100"))

    def finding(rule: str, checked: str) -> Column:
        return F.struct(F.lit(rule).alias("rule"), F.col(checked).cast("bigint").alias("checked"),
                        F.col(rule).cast("bigint").alias("violations"))

    rows = row_checks.select(F.inline(F.array(
        finding("required_candidate", "rows"), finding("required_date", "rows"),
        finding("unparsed_date", "dated_rows"), finding("pct_null", "rows"),
        finding("pct_out_of_range", "pct_rows"))))
    measures = measure_checks.select(F.inline(F.array(
        finding("runoff_not_two", "runoffs"), finding("sum_over_100", "measurements"))))
    return rows.unionByName(measures).withColumn("passed", F.col("violations") == 0)


def poll_readings_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings_quality(read_table(spark, base_dir, "poll_readings"))


# Reference SQL (DuckDB) for the voter age bands, used to check the job.
VOTER_AGE_BANDS_SQL = """
WITH v AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(faixa_etaria, '(\\d+)', 1), '') AS INTEGER) AS age,
         COALESCE(qt_eleitores, 0) AS q
  FROM voter_roll),
b AS (
  SELECT CASE WHEN age BETWEEN 16 AND 17 THEN '16–17' WHEN age BETWEEN 18 AND 24 THEN '18–24'
              WHEN age BETWEEN 25 AND 34 THEN '25–34' WHEN age BETWEEN 35 AND 44 THEN '35–44'
              WHEN age BETWEEN 45 AND 59 THEN '45–59' WHEN age BETWEEN 60 AND 69 THEN '60–69'
              WHEN age >= 70 THEN '70+' END AS band, q
  FROM v),
bands AS (
  SELECT * FROM (VALUES (1, '16–17'), (2, '18–24'), (3, '25–34'), (4, '35–44'), (5, '45–59'),
                        (6, '60–69'), (7, '70+')) t(position, band)),
total AS (SELECT SUM(q) AS t FROM b)
SELECT bands.position, bands.band, CAST(COALESCE(SUM(b.q), 0) AS BIGINT) AS n,
       ROUND(COALESCE(SUM(b.q), 0) * 100.0 / (SELECT t FROM total), 1) AS pct
FROM bands LEFT JOIN b ON b.band = bands.band
GROUP BY bands.position, bands.band
"""

# Reference SQL (DuckDB) for the state heat levels.
STATE_HEAT_LEVELS_SQL = """
WITH u AS (SELECT unnest(['AC', 'AL', 'AM', 'AP', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MG', 'MS', 'MT', 'PA',
                          'PB', 'PE', 'PI', 'PR', 'RJ', 'RN', 'RO', 'RR', 'RS', 'SC', 'SE', 'SP', 'TO']) AS uf),
t AS (SELECT uf, SUM(COALESCE(qt_eleitores, 0)) AS total FROM voter_roll GROUP BY uf),
j AS (SELECT u.uf, CAST(COALESCE(t.total, 0) AS BIGINT) AS total,
             CASE WHEN COALESCE(t.total, 0) > 0 THEN log10(t.total) END AS lg
      FROM u LEFT JOIN t ON t.uf = u.uf),
s AS (SELECT *, MIN(lg) OVER () AS lo, MAX(lg) OVER () AS hi FROM j)
SELECT uf, total,
       CAST(CASE WHEN lg IS NULL THEN -1 WHEN hi = lo THEN 0
                 ELSE floor(((lg - lo) / (hi - lo)) * 4 + 0.5) END AS INTEGER) AS level,
       lg IS NULL AS no_sample
FROM s
"""


# Reference SQL (DuckDB) for the clean registry: latest registration per
# protocol, locale numbers, dd/mm/yyyy dates and range rules.
POLL_REGISTRY_CLEAN_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM poll_registry),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY protocolo
    ORDER BY CASE WHEN regexp_full_match(trim(dt_registro), '\d{1,2}/\d{1,2}/\d{4}')
                  THEN CAST(try_strptime(trim(dt_registro), '%d/%m/%Y') AS DATE) END DESC NULLS LAST,
             qt_entrevistado ASC NULLS LAST, dt_divulgacao ASC NULLS LAST, vr_pesquisa ASC NULLS LAST,
             empresa ASC NULLS LAST, uf ASC NULLS LAST, cargo ASC NULLS LAST, propria ASC NULLS LAST,
             cnpj_empresa ASC NULLS LAST, nr_ano ASC NULLS LAST) AS rn
  FROM d),
k AS (
  SELECT *,
    replace(replace(trim(qt_entrevistado), '.', ''), ',', '.') AS s_txt,
    replace(replace(trim(vr_pesquisa), '.', ''), ',', '.') AS c_txt
  FROM r WHERE rn = 1),
v AS (
  SELECT *,
    CASE WHEN regexp_full_match(s_txt, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(s_txt AS DOUBLE) END AS s,
    CASE WHEN regexp_full_match(c_txt, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(c_txt AS DOUBLE) END AS c
  FROM k)
SELECT trim(protocolo) AS protocolo, trim(uf) AS uf, upper(trim(empresa)) AS firm, trim(cargo) AS cargo,
       CASE WHEN regexp_full_match(trim(dt_divulgacao), '\d{1,2}/\d{1,2}/\d{4}')
            THEN CAST(try_strptime(trim(dt_divulgacao), '%d/%m/%Y') AS DATE) END AS published,
       CASE WHEN s >= 1 THEN s END AS sample, CASE WHEN c >= 0 THEN c END AS cost,
       COALESCE(upper(trim(propria)) = 'S', false) AS self_funded,
       CASE WHEN trim(uf) = 'BR' OR lower(trim(cargo)) = 'presidente' THEN 'presidential' ELSE 'state' END AS level
FROM v
"""

# Reference SQL (DuckDB) for polls per publication month and level.
POLLS_PER_MONTH_SQL = f"""
WITH c AS ({POLL_REGISTRY_CLEAN_SQL}),
l AS (SELECT published, level FROM c WHERE published IS NOT NULL
      UNION ALL SELECT published, 'all' FROM c WHERE published IS NOT NULL)
SELECT strftime(published, '%Y-%m') AS month, level, CAST(COUNT(*) AS BIGINT) AS n FROM l GROUP BY 1, 2
"""

# Reference SQL (DuckDB) for the twelve busiest firms.
TOP_POLLSTERS_SQL = f"""
WITH c AS ({POLL_REGISTRY_CLEAN_SQL}),
f AS (SELECT firm, CAST(COUNT(*) AS BIGINT) AS n,
             CAST(SUM(CAST(COALESCE(cost, 0) AS DECIMAL(22, 2))) AS DOUBLE) AS spend FROM c GROUP BY firm),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, firm ASC NULLS LAST) AS rank FROM f)
SELECT CAST(rank AS INTEGER) AS rank, firm, n, ROUND(spend, 2) AS spend FROM r WHERE rank <= 12
"""

# Reference SQL (DuckDB) for firm concentration per level.
POLLSTER_CONCENTRATION_SQL = f"""
WITH c AS ({POLL_REGISTRY_CLEAN_SQL}),
l AS (SELECT firm, level FROM c UNION ALL SELECT firm, 'all' FROM c),
f AS (SELECT level, firm, COUNT(*) AS k FROM l GROUP BY level, firm),
r AS (SELECT *, row_number() OVER (PARTITION BY level ORDER BY k DESC, firm ASC NULLS LAST) AS pos FROM f),
a AS (SELECT level, SUM(k) AS n, COUNT(*) AS n_firms, MAX(k) AS top1, SUM(k) FILTER (WHERE pos <= 5) AS top5,
             SUM(k * k) AS sq FROM r GROUP BY level)
SELECT level, CAST(n AS BIGINT) AS n, CAST(n_firms AS BIGINT) AS n_firms,
       ROUND(top1 / CAST(n AS DOUBLE) * 100.0, 1) AS top1_pct, ROUND(top5 / CAST(n AS DOUBLE) * 100.0, 1) AS top5_pct,
       CAST(ROUND(sq / (CAST(n AS DOUBLE) * CAST(n AS DOUBLE)) * 10000.0, 0) AS BIGINT) AS hhi
FROM a
"""

# Reference SQL (DuckDB) for the five busiest firms per state.
POLLSTERS_PER_STATE_SQL = f"""
WITH c AS ({POLL_REGISTRY_CLEAN_SQL}),
s AS (SELECT * FROM c WHERE uf <> 'BR'),
st AS (SELECT uf, CAST(COUNT(*) AS BIGINT) AS n_state, CAST(floor(median(sample)) AS BIGINT) AS median_sample
       FROM s GROUP BY uf),
f AS (SELECT uf, firm, CAST(COUNT(*) AS BIGINT) AS n FROM s GROUP BY uf, firm),
r AS (SELECT *, row_number() OVER (PARTITION BY uf ORDER BY n DESC, firm ASC NULLS LAST) AS position FROM f)
SELECT r.uf, CAST(r.position AS INTEGER) AS position, r.firm, r.n, st.n_state, st.median_sample
FROM r JOIN st ON r.uf = st.uf WHERE r.position <= 5
"""


# Reference SQL (DuckDB) for polls per million voters.
POLLS_PER_MILLION_VOTERS_SQL = f"""
WITH c AS ({POLL_REGISTRY_CLEAN_SQL}),
p AS (SELECT uf, CAST(COUNT(*) AS BIGINT) AS polls FROM c WHERE uf <> 'BR' GROUP BY uf),
v AS (SELECT uf, CAST(SUM(COALESCE(qt_eleitores, 0)) AS BIGINT) AS voters FROM voter_roll
      WHERE uf NOT IN ('ZZ', 'VT') GROUP BY uf HAVING SUM(COALESCE(qt_eleitores, 0)) > 0),
j AS (SELECT p.uf, polls, voters, ROUND(polls / CAST(voters AS DOUBLE) * 1e6, 2) AS per_million
      FROM p JOIN v ON p.uf = v.uf),
r AS (SELECT *, row_number() OVER (ORDER BY per_million DESC, uf ASC) AS rank FROM j)
SELECT CAST(rank AS INTEGER) AS rank, uf, polls, voters, per_million FROM r WHERE rank <= 14
"""


# Reference SQL (DuckDB) for the electorate profile.
VOTER_PROFILE_SQL = """
WITH v AS (SELECT *, COALESCE(qt_eleitores, 0) AS q FROM voter_roll),
d AS (
  SELECT 'genero' AS dimension, genero AS label, q FROM v
  UNION ALL SELECT 'grau_instrucao', grau_instrucao, q FROM v
  UNION ALL SELECT 'cor_raca', cor_raca, q FROM v
  UNION ALL SELECT 'obrigatoriedade', obrigatoriedade, q FROM v
  UNION ALL SELECT 'uf', uf, q FROM v WHERE uf NOT IN ('ZZ', 'VT')),
a AS (SELECT dimension, label, SUM(q) AS n FROM d GROUP BY dimension, label),
t AS (SELECT SUM(q) AS total, SUM(CASE WHEN uf = 'ZZ' THEN q ELSE 0 END) AS abroad,
             SUM(COALESCE(qt_biometria, 0)) AS biometric, SUM(COALESCE(qt_deficiencia, 0)) AS disabled FROM v)
SELECT dimension, label, CAST(n AS BIGINT) AS n,
       ROUND(n * 100.0 / CAST(SUM(n) OVER (PARTITION BY dimension) AS DOUBLE), 1) AS pct
FROM a
UNION ALL
SELECT 'summary', x.label, CAST(x.n AS BIGINT), ROUND(x.n * 100.0 / CAST(t.total AS DOUBLE), 1)
FROM t, (SELECT 'total' AS label, total AS n FROM t UNION ALL SELECT 'abroad', abroad FROM t
         UNION ALL SELECT 'biometric', biometric FROM t UNION ALL SELECT 'disabled', disabled FROM t) x
"""
