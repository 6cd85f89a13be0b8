"""Runs of events without long gaps, for keys of any size.

Sorting all events of a key in one task fails for a busy place. Here time is
cut into slots as wide as the gap, so that events in one slot always belong
together. Each slot is reduced to its first and last event before the shuffle;
only these rows, at most one per key and slot, are put in order to see where a
gap lies between them.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_slot(at: str, gap: timedelta) -> Column:
    """The slot of a timestamp column; two events in one slot are less than ``gap`` apart."""
    return F.floor(F.unix_micros(at) / F.lit(max(1, gap // timedelta(microseconds=1)))).cast("long")


def session_starts(events: DataFrame, keys: list[str], at: str, gap: timedelta) -> DataFrame:
    """(keys..., slot, session_start): the session of every slot that holds events.

    A session begins with an event that has none of its key in the ``gap``
    before it; exactly ``gap`` continues one.  Join events on their keys and
    ``time_slot``.  Events without a time are left out.
    """
    slots = (events.where(F.col(at).isNotNull()).groupBy(*keys, time_slot(at, gap).alias("slot"))
             .agg(F.min(at).alias("_first"), F.max(at).alias("_last")))
    order = Window.partitionBy(*keys).orderBy("slot")
    since = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(order))
    starts = F.when(since.isNull() | (since > F.lit(gap // timedelta(microseconds=1))), F.col("_first"))
    return (slots.withColumn("_start", starts)
            .select(*keys, "slot", F.last("_start", ignorenulls=True).over(order).alias("session_start")))
