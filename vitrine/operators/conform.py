"""Conform a flat record into a fixed layout: rename, cast, default and nest in one select."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conform(df: DataFrame, layout: Mapping[str, Mapping[str, tuple[str, str, object]]],
            keep: tuple[str, ...] = ()) -> DataFrame:
    """Build nested groups from flat columns.

    ``layout`` maps group name -> {field: (source column, type, default)}.
    A missing source column becomes the default; present values are cast
    with ``try_cast`` (unreadable values also take the default).  ``keep``
    columns pass through unchanged.  Everything is one projection.
    """
    present = set(df.columns)
    groups: list[Column] = []
    for group, fields in layout.items():
        cols = []
        for name, (source, typ, default) in fields.items():
            d = F.lit(default).cast(typ)
            value = F.coalesce(F.col(source).try_cast(typ), d) if source in present else d
            cols.append(value.alias(name))
        groups.append(F.struct(*cols).alias(group))
    return df.select(*keep, *groups)
