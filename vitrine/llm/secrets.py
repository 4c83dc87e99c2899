"""Credentials left in documents: fixed patterns plus a sliding-window entropy test.

Three patterns find assigned secrets, cloud access keys and long hex
strings.  Beyond them, every long token is a candidate: a window slides over
it, the counts of the characters inside are updated for the one that enters
and the one that leaves, and the Shannon entropy follows from a running sum.
A token shorter than the window is measured over its own length.  It is
reported where the entropy reaches the threshold of its character class (hex
digits, letters of one case with digits, or base64) and length, and no
allow-list pattern explains it.

Everything runs as Spark SQL expressions.  Offsets are code points, end
exclusive.  Defined results for odd input: a null text counts as empty and
has no spans; repeated rows each get their own row; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.tables import read_table

SPAN = "array<struct<start: int, rank: int, stop: int, kind: string>>"

# Pattern, group whose length counts, least length.  A hex or access-key match is the longest run from its
# start, so its least length can be part of the pattern; an assignment that is too short still uses up its text.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}

# Parts of the names above, in lower case: a text without any of them has no assignment.
KEYWORDS = ("passw", "secret", "token", "api_key", "apikey")

# Equals signs only pad a key; before one stands the name it is assigned to.
TOKEN = r"[A-Za-z0-9+/_-]{16,}={0,2}"
WINDOW = 24
HEX_DIGITS = "0123456789abcdef"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
# Bits per character a window must reach: about 1 in 200 random windows of 24 characters has less.
THRESHOLDS = {"hex": 3.0, "one_case": 3.5, "base64": 3.8}
# Characters of a token that are searched at once.  Slices overlap, so that every window lies in one of them.
SLICE = 512
# What a token needs less for every character that it is shorter than the window, for the same share.
LESS_PER_CHARACTER = 0.06

# Words, also in camel case.
WORD = "[A-Z]*[a-z]*(?:[A-Z][a-z]{2,})*+"

# Tokens that look random but are no secrets.
ALLOWED = (
    r"^[0-9]+$",                                                                      # plain numbers
    rf"^{WORD}$",                                                                     # long words
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",  # UUIDs
    r"(?i)example|sample|dummy|placeholder|changeme|xxxx",                            # placeholders
    rf"^{WORD}[0-9]{{0,4}}(?:[/_-]++{WORD}[0-9]{{0,4}})++$",                            # paths and joined words
    r"(?i)^sha(256|384|512)-",                                                        # integrity digests
)


def located(text: Column, pattern: str, possible: Column, group: int = 0) -> Column:
    """All leftmost, non-overlapping matches as ``(start, stop, token, value)``.

    The pieces between matches and the matches themselves alternate, so
    running sums of their lengths are the offsets.  ``possible`` is a cheap
    test that is true wherever the pattern matches; other texts skip the
    search.
    """
    rule = F.lit(pattern)
    parts = F.arrays_zip(
        F.regexp_extract_all(text, rule, F.lit(0)).alias("token"),
        F.regexp_extract_all(text, rule, F.lit(group)).alias("value"),
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"))
    none = F.expr("cast(array() as array<struct<start: int, stop: int, token: string, value: string>>)")
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def step(acc, part):
        begin = acc["at"] + part["gap"]
        end = begin + F.length(part["token"])
        return F.struct(end.alias("at"), F.array_append(acc["found"], F.struct(
            begin.alias("start"), end.alias("stop"), part["token"].alias("token"),
            part["value"].alias("value"))).alias("found"))

    # The piece after the last match has no match of its own.
    matches = F.filter(parts, lambda p: p["token"].isNotNull())
    return F.when(possible, F.aggregate(matches, start, step, lambda acc: acc["found"])).otherwise(none)


def window_entropy(token: Column, alphabet: str, window: int = WINDOW) -> Column:
    """Highest Shannon entropy (bits per character) of any ``window`` characters of ``token``, or of all if it has fewer.

    One step per character: two counts change, and with them the running sum
    of ``c * log2(c)``.
    """
    def weight(count):
        return F.when(count > 0, count * F.log2(F.greatest(count, F.lit(1)))).otherwise(F.lit(0.0))

    zero = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("total"),
                    F.lit(0.0).alias("best"))

    def step(acc, i):
        enters = F.instr(F.lit(alphabet), F.substring(token, i, F.lit(1)))
        leaves = F.when(i > window, F.instr(F.lit(alphabet), F.substring(token, i - window, F.lit(1)))).otherwise(0)
        same = enters == leaves
        up = F.coalesce(F.get(acc["counts"], enters - 1), F.lit(0))
        down = F.coalesce(F.get(acc["counts"], leaves - 1), F.lit(0))
        total = F.when(same, acc["total"]).otherwise(
            acc["total"] + weight(up + 1) - weight(up) + F.when(leaves > 0, weight(down - 1) - weight(down)).otherwise(0.0))
        counts = F.when(same, acc["counts"]).otherwise(F.transform(acc["counts"], lambda c, k: (
            c + (k == enters - 1).cast("int") - (k == leaves - 1).cast("int"))))
        bits = F.when(i >= window, F.lit(math.log2(window)) - total / window).otherwise(0.0)
        return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(acc["best"], bits).alias("best"))

    n = F.length(token)
    return F.aggregate(F.sequence(F.lit(1), n), zero, step, lambda acc: F.when(
        n < window, F.log2(n) - acc["total"] / n).otherwise(acc["best"]))


def any_window_reaches(token: Column, alphabet: str, least: Column) -> Column:
    """Whether a window of ``token`` has an entropy of ``least``; slices behind the first that does aren't searched."""
    def search(data: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.octet_length(data) - WINDOW + 1, F.lit(1)), F.lit(SLICE - WINDOW + 1))
        slices = F.transform(starts, lambda i: F.decode(F.substring(data, i, F.lit(SLICE)), "UTF-8"))
        return F.exists(slices, lambda part: window_entropy(part, alphabet) >= least)

    # Inside a lambda an expression is worked out for every element, so bytes and slices are made before they are used.
    # A cut from bytes doesn't count the characters before it, and tokens are ASCII.
    return F.exists(F.array(F.encode(token, "UTF-8")), search)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, base, extra``: spans of the patterns, and entropy spans that touch none of them."""
    text, small = F.col("body"), F.lower("body")
    named = F.lit(False)
    for word in KEYWORDS:
        named = named | small.contains(word)
    # A hex match is long enough to be a token as well.
    possible = {"assign": F.col("named"), "access": text.contains("AKIA"), "hex": F.col("has_token")}
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body")).select(
        "doc_id", "body", named.alias("named"), text.rlike(TOKEN).alias("has_token")).select(
        "doc_id", *[located(text, p, possible[k], g).alias(k) for k, (p, g, _) in PATTERNS.items()],
        located(text, TOKEN, F.col("has_token")).alias("tokens"))

    def as_spans(matches, rank, kind):
        return F.transform(matches, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["stop"].alias("stop"), F.lit(kind).alias("kind")))

    def long_enough(kind, least):
        return F.filter(kind, lambda m: F.length(m["value"]) >= least)

    base = F.array_sort(F.concat(*[as_spans(long_enough(kind, least), rank, kind)
                                   for rank, (kind, (_, _, least)) in enumerate(PATTERNS.items())]))

    def random_looking(m):
        token = m["token"]
        is_hex = token.rlike("^[0-9a-fA-F]+$")
        least = F.when(is_hex, THRESHOLDS["hex"]).when(token.rlike("^(?:[a-z0-9]+|[A-Z0-9]+)=*$"), THRESHOLDS["one_case"]).otherwise(
            THRESHOLDS["base64"]) - LESS_PER_CHARACTER * F.greatest(WINDOW - F.length(token), F.lit(0))
        return (~token.rlike("|".join(f"(?:{p})" for p in ALLOWED))) & F.when(
            is_hex, any_window_reaches(F.lower(token), HEX_DIGITS, least)).otherwise(any_window_reaches(token, BASE64, least))

    def apart(m):
        return ~F.exists(F.col("base"), lambda b: (b["start"] < m["stop"]) & (m["start"] < b["stop"]))

    return found.select("doc_id", "tokens", base.alias("base")).select(
        "doc_id", "base",
        as_spans(F.filter("tokens", lambda m: apart(m) & random_looking(m)), len(PATTERNS), "entropy").alias("extra"))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and place of the secrets in every document."""
    found = find_secrets(read_table(spark, base_dir, "documents"))

    def count(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in PATTERNS], F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
                        joined(F.array_sort(F.concat("base", "extra"))).alias("spans"))
