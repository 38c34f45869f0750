"""Listing change events from an observation stream.

Each micro-batch runs the same change detection as the batch job, starting from
what earlier batches left of each listing: its newest accepted time, its price if
it was on the market then, and whether it ever was.  That state never expires:
dropping it would turn a relisting into a first listing.  Rows not newer than the
last accepted observation of their listing are dropped, so later micro-batches
never rewrite events already emitted.

A micro-batch writes its events and the new state of the listings it touched as one
folder, which counts once Spark has put its success mark there.  A batch replayed
after a crash finds that mark and changes nothing.  Every
``FULL_STATE_EVERY`` batches the state of all listings is written, so a batch reads
a bounded number of folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseline import schemas
from leaseline.operators import history
from leaseline.plans.cycle import materialize
from leaseline.sources.store import _fs

# A row without an event is a listing's state: event_time is its newest accepted
# time, price its price if on the market then.
BATCH_SCHEMA = "listing_id string, event_time timestamp, event string, price int, ever_live boolean"
FULL_STATE_EVERY = 20


def _complete_batches(spark: SparkSession, output: str) -> dict[int, str]:
    """Folder of each micro-batch written completely, by its number."""
    fs, marks = _fs(spark, f"{output}/batch-*/_SUCCESS")
    folders = [status.getPath().getParent() for status in fs.globStatus(marks) or []]
    return {int(f.getName().split("-")[1]): f.toString() for f in folders}


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], BATCH_SCHEMA)
    return spark.read.schema(BATCH_SCHEMA).parquet(*folders)


def apply_batch(observations: DataFrame, output: str, batch_id: int) -> None:
    """Write the events of one micro-batch and the state it leaves."""
    spark = observations.sparkSession
    done = _complete_batches(spark, output)
    if batch_id in done:
        return
    first = max((n for n in done if n % FULL_STATE_EVERY == 0), default=0)
    known = (
        _read(spark, [folder for n, folder in done.items() if n >= first])
        .where(F.col("event").isNull())
        .groupBy("listing_id")
        .agg(F.max(F.struct("event_time", "price")).alias("s"), F.bool_or("ever_live").alias("ever_live"))
        .select(
            "listing_id",
            F.col("s.event_time").alias("cutoff"),
            F.col("s.price").alias("start_state"),
            "ever_live",
        )
    )
    accepted = materialize(spark, history.candidates_after(observations, known), "accepted-observations")
    events = history.events_from_changes(history.state_changes(accepted), known.where("ever_live"))
    states = accepted.select(
        "listing_id", F.col("observed_at").alias("cutoff"), "state", F.col("state").isNotNull().alias("ever_live")
    )
    before = known.withColumnRenamed("start_state", "state")
    if batch_id % FULL_STATE_EVERY:
        before = before.join(accepted, "listing_id", "left_semi")
    states = states.unionByName(before).groupBy("listing_id").agg(
        F.max(F.struct("cutoff", "state")).alias("s"), F.bool_or("ever_live").alias("ever_live")
    )
    rows = events.withColumn("ever_live", F.lit(None).cast("boolean")).unionByName(
        states.select(
            "listing_id",
            F.col("s.cutoff").alias("event_time"),
            F.lit(None).cast("string").alias("event"),
            F.col("s.state").alias("price"),
            "ever_live",
        )
    )
    rows.write.parquet(f"{output}/batch-{batch_id:010d}-{uuid.uuid4().hex}")


def stream_listing_changes(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    source_options: dict[str, str] | None = None,
):
    """Start the query writing events below ``output``; return it."""
    reader = spark.readStream.schema(schemas.OBSERVATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reader = reader.options(**(source_options or {}))
    writer = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda rows, batch_id: apply_batch(rows, output, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_events(spark: SparkSession, output: str) -> DataFrame:
    """All events written so far."""
    rows = _read(spark, list(_complete_batches(spark, output).values()))
    return rows.where(F.col("event").isNotNull()).drop("ever_live")
