"""Rules that landed tables must keep, checked before anything is published.

A rule is data: its kind, the field it is about and its parameters.  All rules
of a table become one aggregate over that table, so a table is read once
however many rules it has, and every rule gives one finding.

* ``required``: null, NaN or blank text violates.
* ``range``: values below ``low`` or above ``high`` violate; null and NaN aren't checked.
* ``known``: the value occurs in the field ``known_in`` of another table.
* ``filled``: the table has rows; its field is the table's name.

A field is written ``table.column``.  Further names lead into structures and
lists (``squads.players.name``); every element of a list is a value of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    kind: str
    field: str
    low: float | None = None
    high: float | None = None
    known_in: str | None = None


# What the raw tables must keep.
TABLE_RULES = [
    *[Rule("required", field) for field in (
        "pay_daily.Media", "key_stock.Segmento", "job_postings.company", "job_postings.url", "poll_readings.partido",
        "squads.players.name")],
    Rule("range", "pay_daily.Quantidade", low=1),
    Rule("range", "poll_readings.pct", low=0, high=100),
    Rule("range", "dispute_stats.PercentualDevolucao", low=0, high=100),
    Rule("known", "match_events.match_id", known_in="fixtures.match_id"),
    Rule("known", "indicator_points.kpi_id", known_in="indicator_catalog.kpi_id"),
    *[Rule("filled", table) for table in (
        "pay_daily", "key_stock", "job_postings", "poll_readings", "dispute_stats", "squads", "match_events", "fixtures",
        "indicator_points", "indicator_catalog")],
]

FINDING = ["rule", "field", "checked", "violations", "lowest", "highest", "passed"]


def _member(value: Column, name: str, many: bool) -> Column:
    return F.transform(value, lambda x: x[name]) if many else value[name]


def field_values(table: DataFrame, path: Sequence[str]) -> tuple[Column, T.DataType, bool]:
    """Values that a row has under ``path``, their type, and whether they are a list of them."""
    value, kind, many = F.col(path[0]), table.schema[path[0]].dataType, False
    for name in [*path[1:], None]:
        while isinstance(kind, T.ArrayType):
            value = F.flatten(F.filter(value, F.isnotnull)) if many else value
            kind, many = kind.elementType, True
        if name is not None:
            value, kind = _member(value, name, many), kind[name].dataType
    return value, kind, many


def _usable(value: Column, kind: T.DataType) -> Column:
    return value.isNotNull() & ~F.isnan(value) if isinstance(kind, (T.DoubleType, T.FloatType)) else value.isNotNull()


def compile_rule(rule: Rule, table: DataFrame) -> list[Column]:
    """Aggregates for the numbers that a finding has: checked, violations, lowest and highest."""
    if rule.kind == "filled":
        return [F.count(F.lit(1)), (F.count(F.lit(1)) == 0).cast("long"), F.lit(None), F.lit(None)]
    value, kind, many = field_values(table, rule.field.split(".")[1:])

    def violates(x: Column) -> Column:
        if rule.kind == "required":
            return ~_usable(x, kind) | (~x.rlike(r"\S") if isinstance(kind, T.StringType) else F.lit(False))
        bad = F.lit(False)
        if rule.low is not None:
            bad = bad | (x < rule.low)
        return bad | (x > rule.high) if rule.high is not None else bad

    def checked(x: Column) -> Column:
        return _usable(x, kind) if rule.kind == "range" else F.lit(True)

    def both(x: Column) -> Column:
        return checked(x) & violates(x)

    if many:
        found = F.filter(value, checked)
        counts = [F.sum(F.coalesce(F.size(found), F.lit(0))), F.sum(F.coalesce(F.size(F.filter(value, both)), F.lit(0)))]
        ends = [F.min(F.array_min(found)), F.max(F.array_max(found))]
    else:
        counts = [F.count_if(checked(value)), F.count_if(both(value))]
        ends = [F.min(F.when(checked(value), value)), F.max(F.when(checked(value), value))]
    return [*counts, *(ends if rule.kind == "range" else [F.lit(None), F.lit(None)])]


def _finding(rule: Rule, numbers: Sequence[Column]) -> Column:
    checked, violations = (F.coalesce(n, F.lit(0)).cast("long") for n in numbers[:2])
    return F.struct(F.lit(rule.kind).alias("rule"), F.lit(rule.field).alias("field"), checked.alias("checked"),
                    violations.alias("violations"), numbers[2].cast("double").alias("lowest"),
                    numbers[3].cast("double").alias("highest"), (violations == 0).alias("passed"))


def check_known(rule: Rule, table: DataFrame, other: DataFrame) -> DataFrame:
    """Finding of a rule that compares two tables, over the number of rows per value."""
    column, known = rule.field.split(".")[1], rule.known_in.split(".")[1]
    values = table.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    found = values.join(other.select(F.col(known).alias("value"), F.lit(True).alias("found")).distinct(), "value", "left")
    sums = found.agg(F.sum("n").alias("checked"), F.sum(F.when(F.col("found").isNull(), F.col("n"))).alias("violations"))
    return sums.select(_finding(rule, [F.col("checked"), F.col("violations"), F.lit(None), F.lit(None)]).alias("f")).select("f.*")


def check_tables(read: Callable[[str], DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """One finding per rule: ``rule, field, checked, violations, lowest, highest, passed``."""
    found = [check_known(r, read(r.field.split(".")[0]), read(r.known_in.split(".")[0])) for r in rules if r.kind == "known"]
    own = [r for r in rules if r.kind != "known"]
    for name in dict.fromkeys(r.field.split(".")[0] for r in own):
        table, mine = read(name), [r for r in own if r.field.split(".")[0] == name]
        numbers = [[n.alias(f"n{i}_{k}") for k, n in enumerate(compile_rule(r, table))] for i, r in enumerate(mine)]
        findings = F.array(*[_finding(r, [F.col(f"n{i}_{k}") for k in range(4)]) for i, r in enumerate(mine)])
        found.append(table.agg(*sum(numbers, [])).select(F.inline(findings)))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def table_rules_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings of all rules that the raw tables must keep."""
    return check_tables(lambda name: read_table(spark, base_dir, name), TABLE_RULES)
