"""A cache of price bands that never expires.

Bands are expensive to find (they depend on counts across the whole price
range), so they are computed once and kept.  When the cache exists it is
returned as stored, odd rows included; when it does not, the bands are
computed, written, and read back, so a second run returns the same rows.

The cache is Parquet by default.  With ``fmt="json"`` it is JSON: either the
folder this module writes, or a single file holding one JSON array of
objects whose class field is named ``beds`` (Spark reads a top-level array on
one line as one row per element).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaseline import schemas
from leaseline.sources.store import path_exists

JSON_SCHEMA = T.StructType(
    schemas.BANDS.fields + [T.StructField("beds", T.StringType())]
)


def cached_bands(
    spark: SparkSession, cache_path: str, compute: Callable[[], DataFrame], fmt: str = "parquet"
) -> DataFrame:
    if fmt not in ("parquet", "json"):
        raise ValueError("fmt must be 'parquet' or 'json'")
    if not path_exists(spark, cache_path):
        bands = compute().select(*schemas.BANDS.fieldNames())
        bands.write.format(fmt).mode("errorifexists").save(cache_path)
    if fmt == "json":
        raw = spark.read.schema(JSON_SCHEMA).json(cache_path)
        return raw.select(
            F.coalesce("bed_class", "beds").alias("bed_class"), "lower_price", "upper_price"
        )
    return spark.read.schema(schemas.BANDS).parquet(cache_path)
