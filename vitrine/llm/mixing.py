"""Mix sources to target weights by fitting whole documents into word budgets.

Every source gets a share of the total by weight, but no more than
``MOST_REPEATS`` times its own size; what it cannot use goes to the others.  A
target is met with whole copies of the source plus a remainder.  The remainder
is a bounded subset-sum problem over the source's document lengths: documents
are counted by exact length, an even part of each length is taken, the largest
lengths that still fit shrink the rest, and a bounded-knapsack dynamic
program closes the last few words.  Where words are left even so, as with a few
book-length documents, it chooses again among long ones.  The answer is a number
of documents per length; a seeded hash picks which ones.

The length histogram of one source is the largest thing a task holds: it has
at most as many rows as there are different lengths.  Documents of one length
are ranked inside hash buckets whose offsets come from counts, so a length
shared by a third of all rows is spread over many tasks.

Defined results for odd input: a null or empty text has size 0 and takes
nothing; a null source is a source of its own and sorts last; repeated rows
count as documents of their own; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.session import stored
from vitrine.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
SEED = 17
# Documents of one length that are ranked together, and the most buckets a length is split into.
RANKED_TOGETHER = 1_000
MOST_BUCKETS = 4_096
# Largest rest, in words, that the dynamic program closes; greedy steps bring the rest below it where they can.
TABLE_WORDS = 20_000
# For a second choice: lengths it looks at, documents put back for it, and the most bits that its tables hold.
CHOICE_LENGTHS = 64
PUT_BACK = 16
CHOICE_BITS = 1 << 28

HISTOGRAM = "source string, size long, n long, target double, source_size long"
PICKS = "source string, size long, repeats long, extra long"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_targets(sizes: list[int], weights: list[float], most: float = MOST_REPEATS) -> list[float]:
    """Split ``sum(sizes)`` by weight; cap each part at ``most`` times its size and share the excess anew."""
    targets, left = [0.0] * len(sizes), float(sum(sizes))
    open_ones = [i for i, n in enumerate(sizes) if n > 0]
    while open_ones:
        total = sum(weights[i] for i in open_ones)
        capped = [i for i in open_ones if left * weights[i] / total > most * sizes[i]]
        if not capped:
            for i in open_ones:
                targets[i] = left * weights[i] / total
            break
        for i in capped:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in capped)
        open_ones = [i for i in open_ones if i not in set(capped)]
    return targets


def closest_subset(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many items of each length to take so that their sum is as close to ``budget`` as possible from below.

    Bounded knapsack: counts are split into powers of two, and the reachable
    sums after each part are the bits of one integer.
    """
    parts, reach = [], [1]
    mask = (1 << (budget + 1)) - 1
    for k, (length, n) in enumerate(zip(lengths, counts, strict=True)):
        n, step = min(n, budget // length), 1
        while n > 0 and not reach[-1] >> budget & 1:
            take = min(step, n)
            parts.append((k, take))
            reach.append((reach[-1] | reach[-1] << take * length) & mask)
            n, step = n - take, step * 2
    at, picks = reach[-1].bit_length() - 1, [0] * len(lengths)
    for (k, take), before in zip(reversed(parts), reversed(reach[:-1]), strict=True):
        if not before >> at & 1:
            picks[k] += take
            at -= take * lengths[k]
    return picks


def close_rest(lengths: list[int], counts: list[int], picks: list[int], rest: int) -> None:
    """Add documents to ``picks`` that fill the last ``rest`` words, as far as the table covers them."""
    # The table covers small rests only, and one document in hand of each short length is enough to close them.
    usable = [k for k, length in enumerate(lengths) if length <= min(rest, TABLE_WORDS) and counts[k] > picks[k]]
    more = closest_subset([lengths[k] for k in usable], [counts[k] - picks[k] for k in usable],
                          min(rest, TABLE_WORDS)) if usable else []
    for k, n in zip(usable, more, strict=True):
        picks[k] += n


def choose_again(lengths: list[int], counts: list[int], picks: list[int], rest: int) -> list[int]:
    """Other picks, after some long documents were put back; lengths count in units that keep the tables small."""
    picks, back = picks.copy(), PUT_BACK
    looked_at = range(0, len(lengths), -(-len(lengths) // CHOICE_LENGTHS))
    for k in looked_at:
        n = min(picks[k], back)
        picks[k] -= n
        rest += n * lengths[k]
        back -= n
    usable = [k for k in looked_at if lengths[k] <= rest and counts[k] > picks[k]]
    tables = sum(min(counts[k] - picks[k], rest // lengths[k]).bit_length() for k in usable)
    unit = tables * rest // CHOICE_BITS + 1
    more = closest_subset([-(-lengths[k] // unit) for k in usable], [counts[k] - picks[k] for k in usable], rest // unit)
    for k, n in zip(usable, more, strict=True):
        picks[k] += n
        rest -= n * lengths[k]
    close_rest(lengths, counts, picks, rest)
    return picks


def fit_budget(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """Documents to take of each length (descending lengths) so that their words meet ``budget``."""
    def words(numbers: list[int]) -> int:
        return sum(a * b for a, b in zip(lengths, numbers, strict=True))

    total = words(counts)
    picks = [n * budget // total for n in counts]
    rest = budget - words(picks)
    for k, length in enumerate(lengths):
        if rest <= TABLE_WORDS:
            break
        more = min(counts[k] - picks[k], (rest - TABLE_WORDS // 2) // length)
        if more > 0:
            picks[k] += more
            rest -= more * length
    close_rest(lengths, counts, picks, rest)
    rest = budget - words(picks)
    if rest:
        other = choose_again(lengths, counts, picks, rest)
        picks = max(picks, other, key=words)
    return picks


def pick_lengths(histogram: pd.DataFrame) -> pd.DataFrame:
    """For one source: whole repeats of everything, and extra documents per length."""
    rows = histogram.sort_values("size", ascending=False)
    budget, all_words = round(rows["target"].iloc[0]), int(rows["source_size"].iloc[0])
    repeats, rest = divmod(budget, all_words)
    extra = fit_budget(rows["size"].tolist(), rows["n"].tolist(), rest) if rest else [0] * len(rows)
    return rows[["source", "size"]].assign(repeats=repeats, extra=extra)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """Per document ``doc_id, source, size, source_size, target, repeats``: how often the mix takes it.

    Sources, in code-point order with null last, get ``weights`` in turn.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).withColumn(
        "ticket", F.xxhash64(F.lit(seed), "doc_id")), "mix-sizes")
    histogram = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    # One row per source reaches the driver: a mixture has as many sources as somebody gives weights to.
    totals = sorted(histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect(),
                    key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = share_targets([r["words"] for r in totals], [weights[i % len(weights)] for i in range(len(totals))])
    plan = docs.sparkSession.createDataFrame(
        [(r["source"], t, r["words"]) for r, t in zip(totals, targets, strict=True)],
        "source string, target double, source_size long")

    def same(a: DataFrame, b: DataFrame, *keys: str) -> Column:
        test = F.lit(True)
        for k in keys:
            test = test & a[k].eqNullSafe(b[k])
        return test

    known = histogram.join(plan, same(histogram, plan, "source")).select(
        histogram["source"], "size", "n", "target", "source_size")
    picks = known.filter("size > 0").groupBy("source").applyInPandas(pick_lengths, PICKS)

    # Rank of a document among those of its source and length: offset of its bucket, plus its place inside.
    lengths = known.join(picks, same(known, picks, "source", "size"), "left").select(
        known["source"], known["size"], "target", "source_size", F.coalesce("repeats", F.lit(0)).alias("repeats"),
        F.coalesce("extra", F.lit(0)).alias("extra"),
        F.least(F.lit(MOST_BUCKETS), F.ceil(F.col("n") / RANKED_TOGETHER)).alias("buckets"))
    lengths = stored(lengths, "mix-lengths")
    rows = sized.join(lengths, same(sized, lengths, "source", "size")).select(
        "doc_id", sized["source"], sized["size"], "ticket", "target", "source_size", "repeats", "extra",
        F.pmod("ticket", F.col("buckets")).alias("bucket"))
    key = ["source", "size", "bucket"]
    filled = rows.groupBy(*key).agg(F.count("*").alias("n"))
    before = filled.select(*key, (F.sum("n").over(Window.partitionBy("source", "size").orderBy("bucket")) - F.col(
        "n")).alias("offset"))
    placed = rows.withColumn("place", F.row_number().over(Window.partitionBy(*key).orderBy("ticket", "doc_id")))
    return placed.join(before, same(placed, before, *key)).select(
        "doc_id", placed["source"], placed["size"], "source_size", "target",
        (F.col("repeats") + (F.col("offset") + F.col("place") <= F.col("extra")).cast("long")).alias("repeats"))


def take_mixture(docs: DataFrame) -> DataFrame:
    """Rows of ``docs``, with all their columns, as often as the mix takes them.

    Rows that share an id are taken equally often.
    """
    taken = mix_sources(docs).groupBy("doc_id").agg(F.max("repeats").cast("int").alias("repeats")).filter("repeats > 0")
    copies = taken.select("doc_id", F.explode(F.array_repeat(F.lit(0), F.col("repeats"))))
    return docs.alias("d").join(copies.alias("t"), F.expr("d.doc_id <=> t.doc_id")).select("d.*")


def mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words the mix takes of every document, with its source's target."""
    return mix_sources(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
