"""Previous and next row within a key's time order, without one task per key.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to
one task.  One listing or address can carry a large share of all captures, so
the history jobs use a two-level scan instead:

1. rows are cut into (key, time chunk) groups and the neighbour is found
   inside each chunk with an ordinary window;
2. only the first (or last) row of a chunk looks beyond it, to the last (or
   first) row of the nearest non-empty earlier (or later) chunk.  Each of these
   rows brings along the value that the neighbouring chunk needs, and they meet
   in a window per key, whose size is bounded by the number of chunks in the time
   span rather than by the number of rows.  All other rows stay spread by chunk.

Every row passes through both windows once, so the input is computed only once,
however many of these scans follow each other.

The chunk width is a parameter; an hour keeps the hottest key spread over as
many tasks as there are hours in the feed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_SECONDS = 3600

_CHUNK = "_chunk"
_VAL = "_val"


def _chunk_of(ts: str, chunk_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(chunk_seconds * 1_000_000)).cast(
        "long"
    )


def with_neighbour(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    direction: str = "previous",
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Add ``out``: a struct ``{v}`` holding ``value`` of the previous or next
    row of the same key in ``order``, or null when there is no such row.

    ``order`` must start with a timestamp column and be unique within a key.
    Wrapping the value in a struct keeps "no neighbour" (null struct) apart
    from "neighbour whose value is null" (struct with a null field).
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    key = list(key)
    shift, far_end = (F.lag, F.last) if direction == "previous" else (F.lead, F.first)
    wrapped = F.struct(value.alias("v"))

    # Dealt out again in any case: a frame joined on the key alone would otherwise keep the hot key in one task.
    staged = df.withColumn(_CHUNK, _chunk_of(order[0], chunk_seconds)).repartition(*key, _CHUNK)
    local = Window.partitionBy(*key, _CHUNK).orderBy(*order)
    whole = local.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    staged = staged.select("*", shift(wrapped).over(local).alias("_inside"), far_end(wrapped).over(whole).alias("_edge"))

    # Rows that look beyond their chunk, one of each chunk, share the null group of their key.
    outer = F.col("_inside").isNull()
    staged = staged.withColumn("_edge", F.when(outer, F.col("_edge"))).withColumn(
        "_group", F.when(~outer, F.coalesce(_CHUNK, F.lit(0)))
    ).drop(_CHUNK)
    across = shift("_edge").over(Window.partitionBy(*key, "_group").orderBy(order[0]))
    # Without a key or a time, a row has neighbours only among its like.
    placed = reduce(and_, [F.col(c).isNotNull() for c in [*key, order[0]]])
    return staged.withColumn("_across", across).withColumn(
        out, F.coalesce("_inside", F.when(placed, F.col("_across")))
    ).drop("_inside", "_edge", "_group", "_across")


def with_latest(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Add ``out``: the newest non-null ``value`` of the same key up to and
    including the row itself in ``order``, or null when there is none yet.

    ``order`` must start with a timestamp column.  The work is split over time
    chunks as in :func:`with_neighbour`.
    """
    key = list(key)
    staged = (
        df.withColumn(_CHUNK, _chunk_of(order[0], chunk_seconds))
        .withColumn(_VAL, value)
        .repartition(*key, _CHUNK)
    )
    local = Window.partitionBy(*key, _CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumn("_inside", F.last(_VAL, ignorenulls=True).over(local))
    sort_key = F.when(F.col(_VAL).isNotNull(), F.struct(*order))
    summary = staged.groupBy(*key, _CHUNK).agg(F.max_by(F.col(_VAL), sort_key).alias("_edge"))
    across = Window.partitionBy(*key).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *key, _CHUNK, F.last("_edge", ignorenulls=True).over(across).alias("_across")
    )
    joined = staged.join(summary, [*key, _CHUNK], "left")
    return joined.withColumn(out, F.coalesce("_inside", "_across")).drop(
        _CHUNK, _VAL, "_inside", "_across"
    )


def with_positions(ranged: DataFrame, row: str, out: str) -> DataFrame:
    """Add ``out``: each row's position, from 1, in a table written in ranges of one order.

    ``row`` holds the ``monotonically_increasing_id`` that the rows got when they
    were sorted.  Only the row counts of the written ranges meet in one task.
    """
    part = F.shiftright(row, 33)
    parts = ranged.groupBy(part.alias("_part")).agg(F.min(row).alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    placed = ranged.withColumn("_part", part).join(parts, "_part")
    return placed.withColumn(out, F.col(row) + F.col("_shift")).drop("_part", "_shift", row)
