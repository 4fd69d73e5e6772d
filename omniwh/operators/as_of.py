"""Attach the version of a value that was valid at the time of an event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omniwh.functions import utc_day


def version_spans(versions: DataFrame, keys: Sequence[str], since: str, value: Column) -> DataFrame:
    """(keys, valid_from, valid_to, value): the half-open time span in which each value was valid.

    The first version of a key is valid from ever and the last one for ever (null bounds).
    Versions without a time count only if a key has no others; of versions with the same
    time the greatest value counts.
    """
    merged = versions.groupBy(*keys, since).agg(F.max(value).alias("value"))
    by_time = Window.partitionBy(*keys).orderBy(F.col(since).asc_nulls_first())
    return merged.select(
        *keys, since, F.lag(since).over(by_time).alias("_before"), F.lead(since).over(by_time).alias("valid_to"), "value",
    ).where(F.col(since).isNotNull() | F.col("valid_to").isNull()).select(
        *keys, F.when(F.col("_before").isNotNull(), F.col(since)).alias("valid_from"), "valid_to", "value")


def join_as_of(events: DataFrame, spans: DataFrame, keys: Sequence[str], at: str, first, last) -> DataFrame:
    """``events`` with the ``value`` of the span that holds their time ``at``; null if the key has none.

    All events lie between the times ``first`` and ``last``. Keys are joined month by month, so an
    event meets the few versions of its month, however long the key's history, and the events
    of a very frequent key are spread over as many join keys as there are months. Spans are never
    broadcast: a short table of them grows by the months that each is valid in.
    """
    month = lambda c: F.trunc(utc_day(c), "month")
    begin, end = F.lit(first), F.lit(last)
    held = (spans.where((F.col("valid_from").isNull() | (F.col("valid_from") <= end))
                        & (F.col("valid_to").isNull() | (F.col("valid_to") > begin)))
            .withColumn("_month", F.explode(F.sequence(
                month(F.greatest("valid_from", begin)), month(F.least("valid_to", end)), F.expr("interval 1 month")))))
    held = held.select(*[F.col(k).alias(f"_{k}") for k in keys], "_month", "valid_from", "valid_to", "value")
    same = month(F.col(at)) == F.col("_month")
    for k in keys:
        same = same & (F.col(k) == F.col(f"_{k}"))
    inside = (F.col("valid_from").isNull() | (F.col(at) >= F.col("valid_from"))) & (
        F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to")))
    return events.join(held.hint("merge"), same & inside, "left").select(*events.columns, "value")
