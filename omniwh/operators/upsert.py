"""Upserts over immutable files: each returns the new table as a DataFrame.

Parquet has no MERGE, UPDATE or DELETE, so the merged table is computed with
joins and written to a new location by the caller; the table being read is
never overwritten in place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omniwh.operators.numbering import number_rows

OVERWRITE = "overwrite"      # the incoming value, even when it is null
KEEP = "keep"                # the value from the first insert
COALESCE = "coalesce"        # the incoming value unless it is null
LEAST = "least"              # the smaller non-null value


def merge_upsert(target: DataFrame | None, updates: DataFrame, keys: Sequence[str],
                 policy: Mapping[str, str] | None = None,
                 default: str = OVERWRITE) -> DataFrame:
    """Insert new keys and update old ones column by column.

    ``updates`` must hold at most one row per key. Columns of ``target`` that
    ``updates`` lacks are kept (surrogate keys, for instance). A marker column
    tells a matched row from a null-valued one.
    """
    if target is None:
        return updates
    policy = dict(policy or {})
    columns = [c for c in target.columns if c not in keys]
    new = updates.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns
                                 if c in updates.columns], F.lit(True).alias("_hit"))
    old = target.withColumn("_old", F.lit(True))
    joined = old.join(new, list(keys), "full_outer")
    hit = F.col("_hit").isNotNull()
    had = F.col("_old").isNotNull()
    out = [F.col(k) for k in keys]
    for c in columns:
        if c not in updates.columns:
            out.append(F.col(c))
            continue
        newer, older = F.col(f"_new_{c}"), F.col(c)
        rule = policy.get(c, default)
        if rule == OVERWRITE:
            value = F.when(hit, newer).otherwise(older)
        elif rule == KEEP:
            value = F.when(had, older).otherwise(newer)
        elif rule == COALESCE:
            value = F.coalesce(newer, older)
        elif rule == LEAST:
            value = F.least(newer, older)
        else:
            raise ValueError(f"unknown upsert rule {rule!r} for {c}")
        out.append(value.alias(c))
    return joined.select(*out)


def insert_missing(target: DataFrame | None, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add rows whose keys are absent from ``target``; existing rows never change."""
    if target is None:
        return rows
    fresh = rows.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def replace_date_window(target: DataFrame | None, rows: DataFrame, column: str,
                        start, end) -> DataFrame:
    """Delete ``target`` rows whose ``column`` lies in [start, end] and insert ``rows``'s."""
    inside = F.col(column).between(F.lit(start), F.lit(end))
    window_rows = rows.where(inside)
    if target is None:
        return window_rows
    return target.where(~inside | F.col(column).isNull()).unionByName(
        window_rows.select(*target.columns))


def assign_surrogate_keys(existing: DataFrame | None, rows: DataFrame, keys: Sequence[str],
                          sk: str) -> DataFrame:
    """Attach ``sk``: stored keys keep their number, new keys continue after the maximum.

    Numbers start at 1; new keys are numbered in natural-key order.
    """
    if existing is None:
        return number_rows(rows, list(keys), sk, 1)
    known = existing.select(*keys, sk)
    matched = rows.join(known, list(keys), "left")
    top = existing.agg(F.max(sk).alias("m")).first()["m"] or 0
    fresh = number_rows(matched.where(F.col(sk).isNull()).drop(sk), list(keys), sk, top + 1)
    return matched.where(F.col(sk).isNotNull()).unionByName(fresh.select(*matched.columns))
