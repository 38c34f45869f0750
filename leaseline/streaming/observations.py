"""Continuous extraction of observations from a stream of captured pages.

Captured detail pages arrive as Parquet files, in any order and however late.
Copies are dropped by ``snapshot_id`` after parsing, so the state holds ids and
no page bodies; it grows with the captures, since a copy may come at any time.
Each capture is turned into an observation and appended to an observations folder through
Spark's file sink, whose commit log makes the output exactly-once across
restarts.  A second query tails that folder (reading only committed files)
and appends rejected pages to a quarantine folder, so HTML is never parsed
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseline import schemas
from leaseline.operators import extract
from leaseline.sources.store import make_folder


def observation_stream(snapshot_stream: DataFrame) -> DataFrame:
    """Observations from a streaming DataFrame of snapshots (fixed schema)."""
    details = snapshot_stream.where((F.col("kind") == "detail") & ~F.col("timed_out"))
    return extract.extract_observations(extract.extract_page_fields(details))


def stream_observations(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    source_options: dict[str, str] | None = None,
):
    """Start both queries; return them (already finished when ``available_now``)."""
    reader = spark.readStream.schema(schemas.SNAPSHOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reader = reader.options(**(source_options or {}))
    snapshots = reader.parquet(source)
    obs = observation_stream(snapshots)
    writer = (
        obs.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", f"{checkpoint}/observations")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    main = writer.start()
    if available_now:
        main.awaitTermination()
    make_folder(spark, output)  # the first batch may still be running
    rejected = (
        spark.readStream.schema(schemas.OBSERVATIONS)
        .parquet(output)
        .where(F.col("reject_reason").isNotNull())
    )
    side = (
        rejected.writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .outputMode("append")
    )
    if available_now:
        side = side.trigger(availableNow=True)
    q = side.start()
    if available_now:
        q.awaitTermination()
    return main, q
