"""Removal of boilerplate lines by how many of a site's pages carry them.

A line's ratio is the number of its host's different pages that contain it,
divided by all different pages of the host.  Lines above the allowed ratio go;
the rest of the page stays in order.  Copies of a page count once, or their own
text would be taken for boilerplate.  Near copies share many lines and most of
their text, so a page that would lose as much stays whole.  Since a page has only so
many lines, a host has at most (mean distinct lines of a page / ratio) such
lines, so one short array for each host holds them, and pages are never
regrouped by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseline.llm.common import save, whole_text


#: Near copies share more lines than this; a page with fewer boilerplate lines loses them however short it is.
FEW = 3


def _plain(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\x0b\x0c\r"))


def _line_key(line: Column) -> Column:
    return F.xxhash64(_plain(line))


def boilerplate_lines(pages: DataFrame, host: str, text: str, max_ratio: float, least: int) -> DataFrame:
    """``host`` and ``lines``: hashes of the lines surely above ``max_ratio``, for each host that has some.

    A line must exceed the pages expected at that ratio by a standard deviation, so the rule holds for hosts of any size.
    """
    own = pages.select(F.col(host).alias("host"), whole_text(text).alias("text"))
    lines = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: _plain(x) != ""), _line_key))
    own = save(own.select("host", lines.alias("lines")).distinct(), "different-pages")
    total = own.groupBy("host").agg(F.count("*").alias("pages"))
    held = own.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    held = held.where(F.col("n") >= least)
    expected = max_ratio * F.col("pages")
    return (
        held.alias("l")
        .join(total.alias("t"), F.col("l.host").eqNullSafe(F.col("t.host")))
        .where(F.col("n") > expected + F.sqrt(expected * (1 - max_ratio)))
        .groupBy("l.host")
        .agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate(pages: DataFrame, host: str = "source", text: str = "text", max_ratio: float = 0.01, least: int = 3) -> DataFrame:
    """All rows and columns of ``pages``, with ``text`` less its boilerplate lines.

    Adds ``lines_dropped``; an input column of that name is replaced.  Lines
    are compared without outer white space, and those on fewer than ``least``
    different pages stay.  Blank lines never count as boilerplate.  Null text
    becomes empty, rows without a host form a host of their own, and pages with
    the same lines count as one.  A page whose boilerplate has more than
    ``FEW`` different lines and makes up more than half of its text stays whole.
    """
    found = save(boilerplate_lines(pages, host, text, max_ratio, least), "boilerplate")
    rows = pages.select(F.struct("*").alias("row"), F.col(host).alias("at"), whole_text(text).alias("text"))
    rows = rows.join(found, F.col("at").eqNullSafe(F.col("host")), "left")
    lines = F.split("text", "\n")
    # Of the host's lines only the page's own, found by hash, are looked through for each line.
    rows = rows.withColumn("lines", F.array_intersect(F.transform(lines, _line_key), "lines"))
    kept = F.filter(lines, lambda x: (_plain(x) == "") | ~F.array_contains("lines", _line_key(x)))
    rows = rows.select("row", "text", F.when(F.col("lines").isNotNull(), kept).alias("kept"), F.size("lines").alias("found"))
    own_page = (F.col("found") <= FEW) | (2 * F.char_length(F.array_join("kept", "\n")) >= F.char_length("text"))
    rows = rows.select("row", "text", F.when(own_page, F.col("kept")).otherwise(lines).alias("kept"))
    new = {text: F.array_join("kept", "\n"), "lines_dropped": (F.size(lines) - F.size("kept")).cast("long")}
    names = [c for c in pages.columns if c != "lines_dropped"]
    return rows.select(*[new[c].alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in names], new["lines_dropped"].alias("lines_dropped"))
