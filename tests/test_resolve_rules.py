"""Name lookups in steps, and rules over landed tables, on hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitrine.operators.resolve import resolve_in_steps
from vitrine.plans.rules import Rule, check_tables


def test_every_lookup_gets_what_the_last_left_over(spark):
    known = spark.createDataFrame([("Ana",), ("Bia",), ("Caio",), ("Bia",)], "name string")
    ids = spark.createDataFrame([("1", "Ana"), ("2", "Nobody"), ("3", "Caio"), ("3", "Bia")], "key string, name string")
    same = known.select(F.col("name").alias("key"), "name")
    lower = known.select(F.lower("name").alias("key"), "name")
    rows = [(1, "Caio"), (2, "Bia"), (3, "x"), (4, "Caio"), (5, "CAIO"), (6, "Zé"), (7, None), (7, None), (None, "bia")]
    got = resolve_in_steps(spark.createDataFrame(rows, "id long, spelled string"), known, [
        ("id", F.col("id"), ids), ("exact", F.col("spelled"), same), ("lower", F.lower("spelled"), lower)])
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted([
        (1, "Caio", "Ana", "id"),          # the id wins over the name
        (2, "Bia", "Bia", "exact"),        # the id leads to a name that nobody knows
        (3, "x", "Bia", "id"),             # the smallest of two names
        (4, "Caio", "Caio", "exact"), (5, "CAIO", "Caio", "lower"), (6, "Zé", None, "unresolved"),
        (7, None, None, "unresolved"), (7, None, None, "unresolved"), (None, "bia", "Bia", "lower")], key=repr)


def test_one_finding_per_rule(spark):
    tables = {
        "a": spark.createDataFrame([("x", 5.0, [("p",), (None,)]), (" \t", float("nan"), None), (None, -1.0, []), ("y", None, [(" ",), None])],
                                   "name string, v double, people array<struct<name: string>>"),
        "b": spark.createDataFrame([("x",), ("x",)], "id string"), "none": spark.createDataFrame([], "v double"),
        "c": spark.createDataFrame([([[1, 7], [3]],), (None,)], "grid array<array<int>>")}
    rules = [Rule("required", "a.name"), Rule("required", "a.v"), Rule("required", "a.people.name"), Rule("range", "a.v", low=0, high=5),
             Rule("known", "a.name", known_in="b.id"), Rule("filled", "a"), Rule("filled", "none"), Rule("range", "none.v", low=1),
             Rule("range", "c.grid", high=6)]
    found = {(r["rule"], r["field"]): tuple(r)[2:] for r in check_tables(tables.get, rules).collect()}
    assert found == {
        ("required", "a.name"): (4, 2, None, None, False), ("required", "a.v"): (4, 2, None, None, False),
        ("required", "a.people.name"): (4, 3, None, None, False), ("range", "a.v"): (2, 1, -1.0, 5.0, False),
        ("known", "a.name"): (4, 3, None, None, False), ("filled", "a"): (4, 0, None, None, True),
        ("filled", "none"): (0, 1, None, None, False), ("range", "none.v"): (0, 0, None, None, True),
        ("range", "c.grid"): (3, 1, 1.0, 7.0, False)}
