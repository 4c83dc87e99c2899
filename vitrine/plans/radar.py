"""Job-market radar: clean postings, skill tags, tool scores and trends.

Raw input is weekly snapshots of postings from six boards.  A posting is
(source, company_slug, job_id) and recurs in every week it stays open.  The
clean table keeps one row per relevant posting (its last-seen version) and
derives seniority, contract type, salary range and skill tags with JVM-side
regular expressions.  Every report reads that clean table.

Rule tables (seniority, contract, relevance keywords) are stated here as the
data they are; the skill taxonomy is a table and is turned into one
expression, since it is small and fixed (checked below).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.numeric import round_half_away
from vitrine.functions.text import ci_extract, ci_rlike, contains_any, first_matching_label, strip_markup
from vitrine.operators.core import add_rank, keep_first, top_k
from vitrine.operators.quantiles import exact_quantiles
from vitrine.session import scratch_path
from vitrine.sources.snapshots import compare_week_counts, merge_newest_week, replace_table, write_merged, write_week_snapshots
from vitrine.sources.tables import read_table

POSTING = ["source", "company_slug", "job_id"]
POSTING_WEEK = POSTING + ["snapshot_week"]

# Title pattern of a data role.
DATA_TITLE = (
    r"engenheir[ao]\s+de\s+dados|data\s+engineer|analytics\s+engineer|data\s+analyst|"
    r"analista\s+de\s+dados|analista\s+de\s+bi\b|cientista\s+de\s+dados|data\s+scientist|"
    r"data\s+platform|\bmlops\b|machine\s+learning\s+engineer|data\s+science|"
    r"business\s+intelligence|\betl\b|data\s+architect|arquitet[ao]\s+de\s+dados")

# Location words that place a posting in Brazil.
BR_LOCATION_WORDS = [
    "brazil", "brasil", "são paulo", "sao paulo", "rio de janeiro", "belo horizonte", "curitiba",
    "recife", "campinas", "porto alegre", "salvador", "fortaleza", "brasília", "brasilia",
    "florianópolis", "florianopolis", "minas gerais", "paraná", "parana", "pernambuco",
    "rio grande do sul", "santa catarina", "goiânia", "goiania", "espírito santo", "espirito santo",
    "distrito federal"]

# Country words that make a remote posting foreign.
OTHER_COUNTRY_WORDS = [
    "argentina", "méxico", "mexico", "colombia", "colômbia", "usa", "united states", "canada",
    "canadá", "france", "frança", "spain", "españa", "espanha", "chile", "peru", "uruguay", "uruguai"]

# Seniority rules on the title, first match wins.
SENIORITY_RULES = [
    ("intern", r"est[aá]gi"),
    ("junior", r"j[uú]nior|\bjr\b"),
    ("mid", r"pleno|\bpl\b"),
    ("senior", r"s[eê]nior|\bsr\b|senior"),
    ("specialist", r"especialista|specialist|staff|principal"),
    ("lead", r"lead|coordenador|gerente|head|manager"),
]

# Structured contract values and their contract type, in lookup order.
CONTRACT_MAP = [
    ("clt", "employee"), ("efetivo", "employee"), ("full-time", "employee"), ("fulltime", "employee"),
    ("full time", "employee"), ("permanent", "employee"),
    ("pj", "contractor"), ("cnpj", "contractor"), ("cooperado", "contractor"),
    ("contractor", "contractor"), ("contract", "contractor"), ("freelance", "contractor"),
    ("estágio", "internship"), ("estagio", "internship"), ("intern", "internship"),
    ("internship", "internship"), ("menor aprendiz", "internship"), ("apprentice", "internship"),
    ("temporário", "temporary"), ("temporary", "temporary"), ("temp", "temporary"),
    ("part-time", "temporary"), ("parttime", "temporary"),
]

# Contract type read from free text when no structured value resolves, first match wins.
CONTRACT_TEXT_RULES = [
    ("internship", r"est[aá]gi|\bintern\b|menor\s+aprendiz"),
    ("contractor", r"\bpj\b|pessoa\s+jur[íi]dica|\bcnpj\b|cooperad"),
    ("employee", r"\bclt\b|regime\s+clt|carteira\s+assinada"),
    ("temporary", r"tempor[áa]ri|\bfreelance\b"),
]

# A salary stated in prose: a salary word, up to 25 characters on an amount in reais, and up to 25 on a second one
# if a word or dash between them joins the two.
SALARY_WORDS = ["remuneração", "remuneracao", "salário", "salario", "faixa salarial"]
JOINED_BY = ["a", "e", "até", "-", "–", "—"]
REAIS = r"r\$\s?([\d.,]+)"
SALARY_TEXT = (rf"(?:{'|'.join(SALARY_WORDS)})[^$\n]{{0,25}}{REAIS}"
               rf"(?:(?=.{{0,25}}?r\$)[^$]*?(?<!\w)(?:{'|'.join(JOINED_BY)})(?!\w)[^$]*?{REAIS})?")


# ---------------------------------------------------------------- row rules

def relevant_location(location: Column, city: Column, country: Column) -> Column:
    """Location in Brazil, or remote with no other country named."""
    loc = F.lower(F.coalesce(location, F.when(city.isNotNull() | country.isNotNull(),
                                                F.concat_ws(", ", city, country))))
    remote_ok = loc.contains("remot") & ~contains_any(loc, OTHER_COUNTRY_WORDS)
    return F.coalesce(contains_any(loc, BR_LOCATION_WORDS) | remote_ok, F.lit(False))


def relevant_title(title: Column) -> Column:
    return F.coalesce(ci_rlike(title, DATA_TITLE), F.lit(False))


def seniority(title: Column) -> Column:
    return first_matching_label(F.coalesce(title, F.lit("")), SENIORITY_RULES, "unspecified")


def contract_type(contract_raw: Column, text_lower: Column) -> Column:
    """Structured value (exact, then contained key), else text rules, else unspecified.

    ``text_lower`` is the lower-cased title and description (:func:`with_text`).
    """
    k = F.lower(F.trim(contract_raw))
    exact = F.lit(None).cast("string")
    for key, label in reversed(CONTRACT_MAP):
        exact = F.when(k == key, F.lit(label)).otherwise(exact)
    contained = F.lit(None).cast("string")
    for key, label in reversed(CONTRACT_MAP):
        contained = F.when(k.contains(key), F.lit(label)).otherwise(contained)
    return F.coalesce(exact, contained, first_matching_label(text_lower, CONTRACT_TEXT_RULES, "unspecified",
                                                             lowered=True))


def _amount(text: Column) -> Column:
    cleaned = F.replace(F.replace(text, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    v = cleaned.try_cast("double")
    return F.when(v > 0, v)


def salary_columns(salary: Column, desc_lower: Column) -> list[Column]:
    """salary_min, salary_max, salary_currency, salary_origin.

    ``desc_lower`` is the lower-cased description (:func:`with_text`).
    """
    smin, smax, scur = salary["min"], salary["max"], salary["currency"]
    structured = smin.isNotNull() | smax.isNotNull()
    lo = F.coalesce(smin, smax)
    hi = F.coalesce(smax, smin)
    a1 = _amount(ci_extract(desc_lower, SALARY_TEXT, 1, lowered=True))
    a2 = _amount(ci_extract(desc_lower, SALARY_TEXT, 2, lowered=True))
    t_lo = F.least(a1, F.coalesce(a2, a1))
    t_hi = F.greatest(a1, F.coalesce(a2, a1))
    text_ok = a1.isNotNull()
    cur = F.when(F.trim(F.coalesce(scur, F.lit(""))) == "", F.lit("BRL")).otherwise(scur)
    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    return [
        F.when(structured, F.least(lo, hi)).when(text_ok, t_lo).otherwise(null_d).alias("salary_min"),
        F.when(structured, F.greatest(lo, hi)).when(text_ok, t_hi).otherwise(null_d).alias("salary_max"),
        F.when(structured, cur).when(text_ok, F.lit("BRL")).otherwise(null_s).alias("salary_currency"),
        F.when(structured, F.lit("structured")).when(text_ok, F.lit("text")).otherwise(null_s).alias("salary_origin"),
    ]


def skill_tagger(rules: DataFrame) -> Column:
    """One expression tagging the lower-cased text column ``_text`` with every matching skill, in taxonomy order.

    The taxonomy is a small fixed table kept by hand, read once on the driver and compiled into ``array_compact(array(when(rlike)...))``;
    no join or Python function runs per posting.
    """
    rows = rules.select("tag", "position", "patterns").orderBy("position", "tag").collect()
    text = F.col("_text")
    tags = []
    for r in rows:
        cond = F.lit(False)
        for p in r["patterns"] or []:
            cond = cond | ci_rlike(text, p, lowered=True)
        tags.append(F.when(cond, F.lit(r["tag"])))
    if not tags:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*tags))


# ---------------------------------------------------------------- dedups

def _week_order() -> list[Column]:
    return [F.col("_ingest_ts").desc(), F.col("matched_term").asc_nulls_last(), F.col("description").asc_nulls_first()]


def latest_per_posting_week(raw: DataFrame) -> DataFrame:
    """Greatest-_ingest_ts row per (posting, week)."""
    # A posting's rows in one week are few, and exact copies are interchangeable,
    # so the wide rows (long descriptions) are shuffled once, by the window.
    return keep_first(raw, POSTING_WEEK, _week_order(), drop_copies=False)


def latest_per_posting(raw: DataFrame) -> DataFrame:
    """Greatest-_ingest_ts row per posting, ties by newest week, then search term, then text."""
    order = [F.col("_ingest_ts").desc(), F.col("snapshot_week").desc(),
             F.col("matched_term").asc_nulls_last(), F.col("description").asc_nulls_first()]
    return keep_first(raw, POSTING, order, drop_copies=False)


# ---------------------------------------------------------------- row-level queries

def relevant_postings(raw: DataFrame) -> DataFrame:
    """Rows whose title names a data role and whose location is Brazil or remote-without-country."""
    keep = relevant_title(F.col("title")) & relevant_location(F.col("location"), F.col("city"), F.col("country"))
    return raw.filter(keep)


def relevant_postings_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return relevant_postings(read_table(spark, base_dir, "job_postings")).select(
        "source", "job_id", "company_slug", "title", "location", "snapshot_week")


def posting_seniority(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_table(spark, base_dir, "job_postings")
    return (raw.select(*POSTING, "title").distinct()
            .withColumn("seniority", seniority(F.col("title"))))


def posting_contract_type(spark: SparkSession, base_dir: str) -> DataFrame:
    kept = latest_per_posting_week(read_table(spark, base_dir, "job_postings"))
    return with_text(kept).select(*POSTING_WEEK, contract_type(F.col("contract_raw"), F.col("_text"))
                                  .alias("contract_type"))


def posting_salary_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    kept = latest_per_posting_week(read_table(spark, base_dir, "job_postings"))
    return with_text(kept).select(*POSTING_WEEK, *salary_columns(F.col("salary"), F.col("_desc")))


def skill_text(title: Column, description: Column) -> Column:
    return F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(description, F.lit("")))


def with_text(df: DataFrame) -> DataFrame:
    """Add the lower-cased texts the rules search, computed once per row.

    ``_text`` is title and description, ``_desc`` the description alone.
    The rules then run case-sensitively on them (see ``ci_pattern``).
    """
    return (df.withColumn("_text", F.lower(skill_text(F.col("title"), F.col("description"))))
            .withColumn("_desc", F.lower(F.coalesce(F.col("description"), F.lit("")))))


def posting_skill_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    kept = latest_per_posting_week(read_table(spark, base_dir, "job_postings"))
    tagger = skill_tagger(read_table(spark, base_dir, "skill_rules"))
    return with_text(kept).select(*POSTING_WEEK, tagger.alias("skills"))


def posting_markup_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    kept = latest_per_posting_week(read_table(spark, base_dir, "job_postings"))
    return (kept.select(*POSTING_WEEK, strip_markup(F.col("description")).alias("clean"))
            .withColumn("n_chars", F.length("clean")))


# ---------------------------------------------------------------- clean table

def clean_postings_wide(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Clean postings with the extra raw fields some reports need (city, published)."""
    non_portal = F.col("source") != "portal"
    relevant = relevant_title(F.col("title")) & relevant_location(F.col("location"), F.col("city"), F.col("country"))
    kept_rows = raw.filter(~((F.col("source") == "issues") & F.coalesce(F.col("is_pull_request"), F.lit(False))))
    kept_rows = kept_rows.filter(~non_portal | relevant)
    latest = latest_per_posting(kept_rows)
    company = F.trim("company")
    return (with_text(latest)
            .select(
                *POSTING,
                F.when(company == "", F.lit(None).cast("string")).otherwise(company).alias("company"),
                F.trim("title").alias("title"),
                F.col("snapshot_week").alias("week"),
                F.coalesce(F.col("is_remote"), F.coalesce(F.lower("location").contains("remot"), F.lit(False))).alias("is_remote"),
                seniority(F.col("title")).alias("seniority"),
                contract_type(F.col("contract_raw"), F.col("_text")).alias("contract_type"),
                *salary_columns(F.col("salary"), F.col("_desc")),
                skill_tagger(rules).alias("skills"),
                "url", "city", "published"))


CLEAN_COLUMNS = ["source", "company_slug", "job_id", "company", "title", "week", "is_remote", "seniority",
                 "contract_type", "salary_min", "salary_max", "salary_currency", "salary_origin", "skills", "url"]


def clean_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_table(spark, base_dir, "job_postings")
    return clean_postings_wide(raw, read_table(spark, base_dir, "skill_rules"))


def jobs_clean_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_postings(spark, base_dir).select(*CLEAN_COLUMNS)


def weekly_tag_counts(clean: DataFrame) -> DataFrame:
    """Postings per (ISO week, tag); a posting counts once per tag, in its last-seen week."""
    # A plain explode makes Spark drop postings without tags first, and so tag every posting twice,
    # the first time lower-casing its text anew for each pattern.
    return (clean.select("week", F.explode_outer("skills").alias("tag")).filter(F.col("tag").isNotNull())
            .groupBy("week", "tag").agg(F.count(F.lit(1)).alias("postings")))


def jobs_weekly_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_tag_counts(clean_postings(spark, base_dir))


def publish_clean_postings(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Replace the table of clean postings and, next to it, the weekly tag counts; return the postings."""
    root = root or scratch_path(spark, "clean-postings")
    postings = replace_table(jobs_clean_postings(spark, base_dir), f"{root}/postings")
    replace_table(weekly_tag_counts(postings), f"{root}/weekly_tag_counts")
    return postings


def publish_tag_counts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Replace the table of weekly tag counts and return it."""
    return replace_table(jobs_weekly_tag_counts(spark, base_dir), root or scratch_path(spark, "weekly-tag-counts"))


# ---------------------------------------------------------------- scores and trends

def tool_universe(rules: DataFrame) -> DataFrame:
    return rules.filter(F.col("tool").isNotNull()).select("tool").distinct()


def tag_tools(rules: DataFrame) -> DataFrame:
    return rules.filter(F.col("tool").isNotNull()).select("tag", "tool")


def _latest_signal(signals: DataFrame, signal: str, out: str) -> DataFrame:
    s = signals.filter(F.col("signal") == signal)
    latest = s.agg(F.max("snapshot").alias("_snap"))
    return (s.join(F.broadcast(latest), s["snapshot"] == latest["_snap"])
            .filter(F.col("tool").isNotNull())
            .groupBy("tool").agg(F.max("value").alias(out)))


def tool_scores(weekly: DataFrame, rules: DataFrame, signals: DataFrame) -> DataFrame:
    """Percent-rank scores of job demand, new repositories and downloads, weighted into a tier."""
    # The weekly table is (week, tag): weeks times the taxonomy, a small aggregate, so
    # a window over all of it is cheap, and the clean postings are built only once.
    everything = Window.partitionBy(F.lit(1))
    last = (weekly.withColumn("_newest", F.max("week").over(everything))
            .filter(F.col("week") == F.col("_newest")))
    jobs = (last.join(tag_tools(rules), "tag")
            .groupBy("tool").agg(F.sum("postings").alias("job_mentions")))
    uni = (tool_universe(rules)
           .join(jobs, "tool", "left")
           .join(_latest_signal(signals, "repos_ytd", "new_repos"), "tool", "left")
           .join(_latest_signal(signals, "downloads_month", "downloads"), "tool", "left")
           .fillna(0, ["job_mentions", "new_repos", "downloads"]))
    # The universe is the tool list of the taxonomy: a few dozen rows.
    def score(c):
        return round_half_away(F.percent_rank().over(Window.orderBy(c)) * 100.0, 1)
    scored = (uni.withColumn("job_score", score("job_mentions"))
              .withColumn("repo_score", score("new_repos"))
              .withColumn("download_score", score("downloads")))
    w = 0.5 * F.col("job_score") + 0.25 * F.col("repo_score") + 0.25 * F.col("download_score")
    tier = (F.when(w >= 75, "Adopt").when(w >= 50, "Trial").when(w >= 25, "Assess").otherwise("Hold"))
    return scored.select("tool", F.col("job_mentions").cast("long"), F.col("new_repos").cast("long"),
                         F.col("downloads").cast("long"), "job_score", "repo_score", "download_score",
                         round_half_away(w, 1).alias("total_score"), tier.alias("tier"))


def jobs_tool_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return tool_scores(jobs_weekly_tag_counts(spark, base_dir), read_table(spark, base_dir, "skill_rules"),
                       read_table(spark, base_dir, "tool_signals"))


def trending_tools(weekly: DataFrame, rules: DataFrame) -> DataFrame:
    """Share of tool mentions in the recent weeks against the weeks before."""
    # Windows over the small (week, tag) aggregate: rank the distinct weeks, newest first.
    everything = Window.partitionBy(F.lit(1))
    ranked = (weekly.withColumn("_i", F.dense_rank().over(Window.orderBy(F.col("week").desc())))
              .withColumn("_nw", F.max("_i").over(everything)))
    span = F.when(F.col("_nw") >= 8, 4).when(F.col("_nw") >= 2, 1)
    sided = ranked.withColumn("_side", F.when(F.col("_i") <= span, "recent").when(F.col("_i") <= 2 * span, "prior"))
    m = (sided.join(tag_tools(rules), "tag")
         .groupBy("tool").agg(F.sum(F.when(F.col("_side") == "recent", F.col("postings"))).alias("r"),
                              F.sum(F.when(F.col("_side") == "prior", F.col("postings"))).alias("p"),
                              F.max("_nw").alias("_nw_tool")))
    uni = (tool_universe(rules).join(m, "tool", "left").fillna(0, ["r", "p"])
           .withColumn("_nw", F.max("_nw_tool").over(everything)))

    def share(c):
        total = F.sum(c).over(everything)
        return F.when(total == 0, F.lit(0.0)).otherwise(round_half_away(F.col(c) * 100.0 / total, 1))
    enough = F.coalesce(F.col("_nw"), F.lit(0)) >= 2
    out = (uni.withColumn("share_recent_pct", share("r")).withColumn("share_prior_pct", share("p"))
           .select("tool",
                   F.when(enough, F.col("r")).cast("long").alias("mentions_recent"),
                   F.when(enough, F.col("p")).cast("long").alias("mentions_prior"),
                   F.when(enough, F.col("share_recent_pct")).alias("share_recent_pct"),
                   F.when(enough, F.col("share_prior_pct")).alias("share_prior_pct"),
                   F.when(enough, round_half_away(F.col("share_recent_pct") - F.col("share_prior_pct"), 1))
                   .alias("delta_pp")))
    direction = (F.when(F.col("delta_pp") > 0.1, "up").when(F.col("delta_pp") < -0.1, "down").otherwise("flat"))
    return add_rank(out.withColumn("direction", direction),
                    [F.col("delta_pp").desc_nulls_last(), F.col("tool")]).withColumn("rank", F.col("rank").cast("int"))


def jobs_trending_tools(spark: SparkSession, base_dir: str) -> DataFrame:
    return trending_tools(jobs_weekly_tag_counts(spark, base_dir), read_table(spark, base_dir, "skill_rules"))


# ---------------------------------------------------------------- reports on the clean table

def cooccurrence(clean: DataFrame, k: int = 15) -> DataFrame:
    """Most frequent skill pairs within one posting, with their share of all postings.

    Pairs are formed inside each posting's own tag list, so the pairs per
    row are bounded by the taxonomy size, not by the data.
    """
    tags = F.array_sort(F.array_distinct(F.col("skills")))
    pairs = F.flatten(F.transform(tags, lambda a, i: F.transform(
        F.slice(tags, i + 2, F.greatest(F.size(tags), F.lit(1))), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    # Each posting also yields one null pair, so the same aggregate counts all
    # postings; the (at most taxonomy-squared) pair counts then carry that
    # total through a window over the small aggregate.
    with_total = F.concat(pairs, F.array(F.struct(F.lit(None).cast("string").alias("a"),
                                                  F.lit(None).cast("string").alias("b"))))
    counts = (clean.select(F.explode(with_total).alias("p"))
              .groupBy(F.col("p.a").alias("skill_a"), F.col("p.b").alias("skill_b"))
              .agg(F.count(F.lit(1)).alias("n_postings")))
    total = F.max(F.when(F.col("skill_a").isNull(), F.col("n_postings"))).over(Window.partitionBy(F.lit(1)))
    counts = counts.withColumn("_total", total).filter(F.col("skill_a").isNotNull())
    top = top_k(counts, [F.col("n_postings").desc(), F.col("skill_a"), F.col("skill_b")], k)
    return top.select(F.col("rank").cast("int"), "skill_a", "skill_b", "n_postings",
                      round_half_away(F.col("n_postings") * 100.0 / F.col("_total"), 1).alias("pct"))


def skill_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    return cooccurrence(clean_postings(spark, base_dir))


def _salary_groups(clean: DataFrame) -> DataFrame:
    with_salary = clean.filter(F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull())
    return with_salary.select(
        F.inline(F.array(F.struct(F.col("seniority").alias("g")), F.struct(F.lit("all").alias("g")))),
        "salary_currency", "salary_min", "salary_max").withColumnRenamed("g", "seniority")


def salary_quantiles_report(clean: DataFrame, min_n: int = 5) -> DataFrame:
    """Exact medians and interpolated quartiles of salary per seniority and currency."""
    g = _salary_groups(clean)
    keys = ["seniority", "salary_currency"]
    j = exact_quantiles(g, keys, specs={
        "salary_min": {"median_min": 0.5},
        "salary_max": {"median_max": 0.5, "p25_max": 0.25, "p75_max": 0.75}}).filter(F.col("n") >= min_n)
    return j.select(*keys, "n", *[round_half_away(c, 0).alias(c)
                                  for c in ["median_min", "median_max", "p25_max", "p75_max"]])


def salary_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return salary_quantiles_report(clean_postings(spark, base_dir))


def approx_salary_quantiles_report(clean: DataFrame, min_n: int = 5, accuracy: int = 10000) -> DataFrame:
    """Quartiles of salary_max from a mergeable sketch; rank error about n / accuracy."""
    g = _salary_groups(clean)
    agg = g.groupBy("seniority", "salary_currency").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("salary_max", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return agg.filter(F.col("n") >= min_n).select(
        "seniority", "salary_currency", "n",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def approx_salary_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_salary_quantiles_report(clean_postings(spark, base_dir))


def approx_employer_counts_report(raw: DataFrame, method: str = "exact", rsd: float = 0.005) -> DataFrame:
    """Rows and distinct employers and posting ids per board and week, and per board ('all').

    ``method='exact'`` counts distinct values with Spark's two-phase distinct
    aggregate: each task first reduces its rows to distinct (board, week,
    value) triples, so only those are shuffled.  ``method='sketch'`` uses a
    HyperLogLog++ sketch of relative error ``rsd`` per group instead, which
    keeps a fixed-size buffer per group; at the precision a 2 % bound needs
    (rsd 0.005, 64 K registers) the buffers cost more than the exact count
    on these tables, so exact is the default.
    """
    both = raw.select("source", "company_slug", "job_id",
                      F.inline(F.array(F.struct(F.col("snapshot_week").alias("w")), F.struct(F.lit("all").alias("w")))))
    if method == "sketch":
        companies = F.approx_count_distinct("company_slug", rsd)
        postings = F.approx_count_distinct("job_id", rsd)
    else:
        companies, postings = F.count_distinct("company_slug"), F.count_distinct("job_id")
    return both.groupBy("source", F.col("w").alias("snapshot_week")).agg(
        F.count(F.lit(1)).alias("rows"), companies.alias("est_companies"), postings.alias("est_postings"))


def approx_employer_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_employer_counts_report(read_table(spark, base_dir, "job_postings"))


def coverage(clean: DataFrame) -> DataFrame:
    """Postings, distinct employers and remote / salary coverage per board and overall."""
    company = F.when(F.trim("company") != "", F.trim("company"))
    agg = (clean.rollup("source").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.count_distinct(company).alias("n_companies"),
        F.count_if(F.col("is_remote")).alias("n_remote"),
        F.count_if(F.col("salary_min").isNotNull() | F.col("salary_max").isNotNull()).alias("n_salary"),
        F.grouping("source").alias("_all")))
    total = F.max(F.when(F.col("_all") == 1, F.col("n_postings"))).over(Window.partitionBy(F.lit(1)))
    return agg.select(
        F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col("source")).alias("source"),
        "n_postings",
        round_half_away(F.col("n_postings") * 100.0 / total, 1).alias("pct"),
        "n_companies", "n_remote",
        round_half_away(F.col("n_remote") * 100.0 / F.col("n_postings"), 1).alias("pct_remote"),
        "n_salary",
        round_half_away(F.col("n_salary") * 100.0 / F.col("n_postings"), 1).alias("pct_salary"))


def posting_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return coverage(clean_postings(spark, base_dir))


def dimension_summary(clean_wide: DataFrame) -> DataFrame:
    """Counts by seniority, contract type, city and remote flag in one long table (one pass)."""
    city = F.trim("city")
    stacked = clean_wide.select(F.inline(F.array(
        F.struct(F.lit("seniority").alias("dimension"), F.col("seniority").alias("value")),
        F.struct(F.lit("contract_type").alias("dimension"), F.col("contract_type").alias("value")),
        F.struct(F.lit("city").alias("dimension"), F.when(city != "", city).alias("value")),
        F.struct(F.lit("remote").alias("dimension"),
                 F.when(F.col("is_remote"), "true").otherwise("false").alias("value")))))
    stacked = stacked.filter((F.col("dimension") != "city") | F.col("value").isNotNull())
    return stacked.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))


def posting_dimension_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimension_summary(clean_postings(spark, base_dir))


def employers(clean: DataFrame, k: int = 15) -> DataFrame:
    named = clean.filter(F.col("company").isNotNull() & (F.trim("company") != ""))
    agg = named.groupBy("company", "source").agg(
        F.count(F.lit(1)).alias("n_postings"), F.count_if(F.col("is_remote")).alias("n_remote"))
    top = top_k(agg, [F.col("n_postings").desc(), F.col("company"), F.col("source")], k)
    return top.select(F.col("rank").cast("int"), "company", "source", "n_postings", "n_remote")


def top_employers(spark: SparkSession, base_dir: str) -> DataFrame:
    return employers(clean_postings(spark, base_dir))


def published_timestamp(text: Column) -> Column:
    """ISO-8601 date-time (offset applied), epoch milliseconds, or dd/mm/yyyy; else null."""
    t = F.trim(text)
    iso = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}"), F.try_to_timestamp(t))
    epoch = F.when(t.rlike(r"^\d+$"), F.timestamp_millis(t.try_cast("long")))
    dmy = F.when(t.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_timestamp(t, F.lit("dd/MM/yyyy")))
    return F.coalesce(iso, epoch, dmy)


def newest(clean_wide: DataFrame, k: int = 25) -> DataFrame:
    linked = clean_wide.filter(F.col("url").isNotNull() & (F.trim("url") != ""))
    linked = linked.withColumn("published_ts", published_timestamp(F.col("published")))
    order = [F.col("published_ts").desc_nulls_last(), F.col("title"), F.col("source"),
             F.col("company_slug"), F.col("job_id")]
    top = top_k(linked, order, k)
    return top.select(F.col("rank").cast("int"), "source", "company_slug", "job_id", "title", "company",
                      "published_ts", "url")


def newest_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return newest(clean_postings(spark, base_dir))


# ---------------------------------------------------------------- landing and upserts

SNAPSHOT_COLUMNS = ["source", "job_id", "company_slug", "snapshot_week", "_ingest_ts", "_written_week"]


def postings_snapshot_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the raw postings as weekly snapshot partitions in a fresh folder and read them back.

    Fails if a week holds fewer or more rows than were written.
    """
    raw = read_table(spark, base_dir, "job_postings")
    stored = write_week_snapshots(raw, scratch_path(spark, "postings-weeks"))
    wrong = [r["week"] for r in compare_week_counts(raw, stored).filter("not match").collect()]
    if wrong:
        raise ValueError(f"weeks stored incompletely: {wrong}")
    return stored.select(*SNAPSHOT_COLUMNS)


def postings_merge_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the newest week into the earlier postings and store the result as a new version."""
    merged = merge_newest_week(read_table(spark, base_dir, "job_postings"))
    target = write_merged(merged, scratch_path(spark, "postings-merged"))
    return spark.read.parquet(target)


# Reference SQL (DuckDB) for seniority labels, rules tried in order on the lower-cased title.
POSTING_SENIORITY_SQL = r"""
SELECT DISTINCT source, company_slug, job_id, title,
  CASE
    WHEN regexp_matches(lower(title), 'est[aá]gi') THEN 'intern'
    WHEN regexp_matches(lower(title), 'j[uú]nior|\bjr\b') THEN 'junior'
    WHEN regexp_matches(lower(title), 'pleno|\bpl\b') THEN 'mid'
    WHEN regexp_matches(lower(title), 's[eê]nior|\bsr\b|senior') THEN 'senior'
    WHEN regexp_matches(lower(title), 'especialista|specialist|staff|principal') THEN 'specialist'
    WHEN regexp_matches(lower(title), 'lead|coordenador|gerente|head|manager') THEN 'lead'
    ELSE 'unspecified' END AS seniority
FROM job_postings
"""

# Reference SQL (DuckDB) for the relevance filter on title and location.
RELEVANT_POSTINGS_FILTER_SQL = f"""
WITH p AS (
  SELECT *, lower(COALESCE(location, CASE WHEN city IS NOT NULL OR country IS NOT NULL
                                          THEN concat_ws(', ', city, country) END)) AS loc
  FROM job_postings)
SELECT source, job_id, company_slug, title, location, snapshot_week
FROM p
WHERE COALESCE(regexp_matches(lower(title), '{DATA_TITLE}'), false)
  AND COALESCE(({" OR ".join(f"contains(loc, '{w}')" for w in BR_LOCATION_WORDS)})
               OR (contains(loc, 'remot') AND NOT ({" OR ".join(f"contains(loc, '{w}')" for w in OTHER_COUNTRY_WORDS)})),
               false)
"""
