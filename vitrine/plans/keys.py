"""Payment-key stock jobs over monthly snapshots.

Each snapshot (``_snapshot`` = ``YYYY-MM``) holds the month-end stock of keys
per institution, key type, owner nature and segment.  Reports read the newest
non-empty snapshot inside a short lookback, chosen by a one-row aggregate and
applied with a broadcast join, so the choice never goes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.numeric import round_half_away
from vitrine.operators.core import top_k
from vitrine.sources.tables import read_table

STOCK_COLUMNS = ["Data", "ISPB", "Nome", "TipoChave", "NaturezaUsuario", "Segmento", "qtdChaves"]


def _month_minus(month: str, n: int) -> str:
    year, mon = int(month[:4]), int(month[5:7])
    idx = year * 12 + (mon - 1) - n
    return f"{idx // 12:04d}-{idx % 12 + 1:02d}"


def latest_snapshot(stock: DataFrame, as_of: str = "2026-08", lookback: int = 4) -> DataFrame:
    """Rows of the newest non-empty snapshot among the ``lookback`` months ending at ``as_of``.

    The literal range filter reaches the Parquet scan; the chosen period is a
    one-row aggregate broadcast back onto the rows.
    """
    lo = _month_minus(as_of, lookback - 1)
    in_range = stock.filter((F.col("_snapshot") >= lo) & (F.col("_snapshot") <= as_of))
    chosen = in_range.agg(F.max("_snapshot").alias("snapshot")).filter(F.col("snapshot").isNotNull())
    return (in_range.join(F.broadcast(chosen), in_range["_snapshot"] == chosen["snapshot"])
            .select("snapshot", *STOCK_COLUMNS))


def key_stock_latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_snapshot(read_table(spark, base_dir, "key_stock"))


def ranking_growth(stock: DataFrame, as_of: str = "2026-08", lookback: int = 4,
                   months: int = 3, k: int = 10) -> DataFrame:
    """Institutions whose key stock grew most between the latest snapshot and ``months`` earlier."""
    lo = _month_minus(as_of, lookback - 1)
    chosen = (stock.filter((F.col("_snapshot") >= lo) & (F.col("_snapshot") <= as_of))
              .agg(F.max("_snapshot").alias("now"))
              .filter(F.col("now").isNotNull())
              .withColumn("prior", F.date_format(
                  F.add_months(F.to_date(F.concat(F.col("now"), F.lit("-01"))), -months), "yyyy-MM")))
    # Two rows, (now, True) and (prior, False): an equi-join on the snapshot
    # label, so the scan side is matched by hash against a tiny table.
    periods = chosen.select(F.inline(F.array(
        F.struct(F.col("now").alias("_snap"), F.lit(True).alias("_is_now")),
        F.struct(F.col("prior").alias("_snap"), F.lit(False).alias("_is_now")))))
    # The literal bound reaches the Parquet scan, so older snapshots are never read.
    recent = stock.filter((F.col("_snapshot") >= _month_minus(as_of, lookback - 1 + months)) & (F.col("_snapshot") <= as_of))
    both = recent.join(F.broadcast(periods), recent["_snapshot"] == periods["_snap"])
    is_now = F.col("_is_now")
    per = (both.groupBy("ISPB").agg(
        F.sum(F.when(is_now, F.col("qtdChaves"))).alias("keys_now"),
        F.sum(F.when(~is_now, F.col("qtdChaves"))).alias("keys_prior"),
        F.count_if(is_now).alias("_n_now"),
        F.count_if(~is_now).alias("_n_prior"),
        F.min(F.when(is_now, F.trim("Nome"))).alias("name"))
        .filter((F.col("_n_now") > 0) & (F.col("_n_prior") > 0) & (F.col("keys_prior") > 0))
        .withColumn("delta", F.col("keys_now") - F.col("keys_prior"))
        .withColumn("pct", round_half_away(F.col("delta") / F.col("keys_prior").cast("double") * 100.0, 1)))
    ranked = top_k(per, [F.col("delta").desc(), F.col("ISPB").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "ISPB", "name", "keys_now", "keys_prior", "delta", "pct")


def key_ranking_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking_growth(read_table(spark, base_dir, "key_stock"))


def stock_breakdown(latest: DataFrame) -> DataFrame:
    """Keys, share, rows and distinct institutions per key type, owner nature and segment.

    The three dimensions are stacked with one ``inline`` and aggregated in a
    single pass; shares are a window over the small aggregate.
    """
    def _value(c):
        return F.coalesce(F.trim(F.col(c)), F.lit("—"))
    stacked = latest.select(
        "ISPB", F.coalesce(F.col("qtdChaves"), F.lit(0)).alias("q"),
        F.inline(F.array(
            F.struct(F.lit("tipo").alias("dimension"), _value("TipoChave").alias("value")),
            F.struct(F.lit("natureza").alias("dimension"), _value("NaturezaUsuario").alias("value")),
            F.struct(F.lit("segmento").alias("dimension"), _value("Segmento").alias("value")))))
    agg = stacked.groupBy("dimension", "value").agg(
        F.sum("q").alias("keys"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ISPB").alias("n_institutions"))
    total = F.sum("keys").over(Window.partitionBy("dimension"))
    return agg.select("dimension", "value", "keys",
                      round_half_away(F.try_divide(F.col("keys") * 100.0, total.cast("double")), 1).alias("pct"),
                      "n_rows", "n_institutions")


def key_stock_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock_breakdown(key_stock_latest_snapshot(spark, base_dir))


def snapshot_purity(stock: DataFrame) -> DataFrame:
    """Per snapshot, the rows dated outside the month the snapshot names."""
    ym = F.date_format("Data", "yyyy-MM")
    foreign = ym != F.col("_snapshot")
    return (stock.groupBy(F.col("_snapshot").alias("snapshot")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(foreign).alias("n_foreign"),
        F.array_sort(F.collect_set(F.when(foreign, ym))).alias("foreign_months"))
        .withColumn("pure", F.col("n_foreign") == 0))


def key_snapshot_purity(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot_purity(read_table(spark, base_dir, "key_stock"))


def distinct_rows(stock: DataFrame) -> DataFrame:
    """Exact duplicates collapsed, ignoring the audit column; ``copies`` counts them."""
    cols = [F.col(c) if c != "Nome" else F.trim("Nome").alias("Nome") for c in STOCK_COLUMNS]
    return stock.select(*cols, "_snapshot").groupBy(*STOCK_COLUMNS, "_snapshot").agg(
        F.count(F.lit(1)).alias("copies"))


def key_stock_distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_rows(read_table(spark, base_dir, "key_stock"))


# Reference SQL (DuckDB) for the distinct key-stock rows.
KEY_STOCK_DISTINCT_ROWS_SQL = """
SELECT Data, ISPB, trim(Nome) AS Nome, TipoChave, NaturezaUsuario, Segmento, qtdChaves, _snapshot,
       CAST(COUNT(*) AS BIGINT) AS copies
FROM key_stock
GROUP BY Data, ISPB, trim(Nome), TipoChave, NaturezaUsuario, Segmento, qtdChaves, _snapshot
"""


# Reference SQL (DuckDB) for the newest non-empty snapshot in the lookback.
KEY_STOCK_LATEST_SNAPSHOT_SQL = """
WITH r AS (SELECT * FROM key_stock WHERE _snapshot >= '2026-05' AND _snapshot <= '2026-08'),
c AS (SELECT MAX(_snapshot) AS snapshot FROM r)
SELECT c.snapshot, Data, ISPB, Nome, TipoChave, NaturezaUsuario, Segmento, qtdChaves
FROM r JOIN c ON r._snapshot = c.snapshot
"""


# Reference SQL (DuckDB) for the latest stock broken down by dimension.
KEY_STOCK_BREAKDOWN_SQL = f"""
WITH l AS ({KEY_STOCK_LATEST_SNAPSHOT_SQL}),
s AS (
  SELECT 'tipo' AS dimension, COALESCE(trim(TipoChave), '—') AS value, ISPB, COALESCE(qtdChaves, 0) AS q FROM l
  UNION ALL SELECT 'natureza', COALESCE(trim(NaturezaUsuario), '—'), ISPB, COALESCE(qtdChaves, 0) FROM l
  UNION ALL SELECT 'segmento', COALESCE(trim(Segmento), '—'), ISPB, COALESCE(qtdChaves, 0) FROM l),
a AS (SELECT dimension, value, CAST(SUM(q) AS BIGINT) AS keys, CAST(COUNT(*) AS BIGINT) AS n_rows,
             CAST(COUNT(DISTINCT ISPB) AS BIGINT) AS n_institutions FROM s GROUP BY dimension, value)
SELECT dimension, value, keys,
       ROUND(keys * 100.0 / CAST(SUM(keys) OVER (PARTITION BY dimension) AS DOUBLE), 1) AS pct, n_rows, n_institutions
FROM a
"""

# Reference SQL (DuckDB) for snapshot purity.
KEY_SNAPSHOT_PURITY_SQL = """
WITH k AS (SELECT _snapshot, strftime(Data, '%Y-%m') AS ym FROM key_stock)
SELECT _snapshot AS snapshot, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(*) FILTER (WHERE ym <> _snapshot) AS BIGINT) AS n_foreign,
       COALESCE(list_sort(list_distinct(list(ym) FILTER (WHERE ym <> _snapshot))), []) AS foreign_months,
       COUNT(*) FILTER (WHERE ym <> _snapshot) = 0 AS pure
FROM k GROUP BY _snapshot
"""


# Reference SQL (DuckDB) for the ten institutions whose key stock grew most over three months.
KEY_RANKING_GROWTH_SQL = """
WITH r AS (SELECT _snapshot FROM key_stock WHERE _snapshot >= '2026-05' AND _snapshot <= '2026-08'),
c AS (SELECT MAX(_snapshot) AS now,
             strftime(CAST(MAX(_snapshot) || '-01' AS DATE) - INTERVAL 3 MONTH, '%Y-%m') AS prior
      FROM r),
k AS (
  SELECT ISPB,
         SUM(qtdChaves) FILTER (WHERE _snapshot = c.now) AS keys_now,
         SUM(qtdChaves) FILTER (WHERE _snapshot = c.prior) AS keys_prior,
         COUNT(*) FILTER (WHERE _snapshot = c.now) AS n_now,
         COUNT(*) FILTER (WHERE _snapshot = c.prior) AS n_prior,
         MIN(trim(Nome)) FILTER (WHERE _snapshot = c.now) AS name
  FROM key_stock JOIN c ON key_stock._snapshot IN (c.now, c.prior)
  GROUP BY ISPB),
f AS (SELECT *, keys_now - keys_prior AS delta FROM k WHERE n_now > 0 AND n_prior > 0 AND keys_prior > 0),
o AS (SELECT *, row_number() OVER (ORDER BY delta DESC, ISPB ASC) AS rank FROM f)
SELECT CAST(rank AS INTEGER) AS rank, ISPB, name, CAST(keys_now AS BIGINT) AS keys_now,
       CAST(keys_prior AS BIGINT) AS keys_prior, CAST(delta AS BIGINT) AS delta,
       ROUND(delta / CAST(keys_prior AS DOUBLE) * 100.0, 1) AS pct
FROM o WHERE rank <= 10
"""
