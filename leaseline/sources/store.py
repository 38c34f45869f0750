"""The store: four tables kept as versioned Parquet folders.

Parquet files cannot be updated in place, and a job must never overwrite the
files it is reading.  Every write therefore goes to a new version folder
``<root>/v=<number>/`` holding one folder per table; a ``_COMPLETE`` marker is
created only after all four tables are written, and readers take the newest
version that has the marker.  A half-written version is invisible.

A version may also hold only what changed: for each table the keys whose rows
differ, and their new rows.  Readers put such versions on top of the newest
whole one, and every so often a whole version is written again, so that a small
change costs a small write and reading stays cheap.

Paths go through the Hadoop file-system API, so the same code works on local
disk, HDFS or an object store.
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseline import schemas
from leaseline.sources.tables import read_parquet_or_empty, read_table

COMPLETE_MARKER = "_COMPLETE"
CLAIM_MARKER = "_CLAIMED"
VERSION_PREFIX = "v="
#: The column by which each table's rows are replaced.
ROW_KEYS = {"address": "address_id", "address_history": "address_id", "listing": "listing_id", "listing_history": "listing_id"}
#: Versions of changes that may stand on a whole one.
MAX_CHANGES = 20


@dataclass(frozen=True)
class Store:
    address: DataFrame
    address_history: DataFrame
    listing: DataFrame
    listing_history: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.STORE_TABLES}

    def replace(self, **tables: DataFrame) -> Store:
        return Store(**{**self.tables(), **tables})


def store_from_tables(spark: SparkSession, data_dir: str) -> Store:
    """The four tables stored flat as ``<data_dir>/<table>.parquet``."""
    return Store(**{name: read_table(spark, data_dir, name) for name in schemas.STORE_TABLES})


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    found = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            try:
                number = int(name[len(VERSION_PREFIX):])
            except ValueError:
                continue
            marker = status.getPath().suffix("/" + COMPLETE_MARKER)
            found.append((number, bool(fs.exists(marker))))
    return sorted(found)


def version_dir(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{number:010d}"


def latest_complete_version(spark: SparkSession, root: str) -> str | None:
    complete = [n for n, done in _versions(spark, root) if done]
    return version_dir(root, complete[-1]) if complete else None


def _since_whole(spark: SparkSession, root: str) -> tuple[str | None, list[str]]:
    """The newest whole version, and the versions of changes completed after it."""
    changes: list[str] = []
    for number, done in reversed(_versions(spark, root)):
        if done:
            version = version_dir(root, number)
            if path_exists(spark, f"{version}/{next(iter(ROW_KEYS))}.parquet"):
                return version, changes[::-1]
            changes.append(version)
    return None, changes[::-1]


def read_store(spark: SparkSession, root: str) -> Store:
    """The newest complete version under ``root``; flat tables if there is none.

    Missing tables read as empty, so an empty or new store is valid.
    """
    whole, changes = _since_whole(spark, root)
    base = whole if whole is not None else root
    tables = {}
    for name, key in ROW_KEYS.items():
        rows = read_parquet_or_empty(spark, f"{base}/{name}.parquet", schemas.TABLES[name])
        tables[name] = _with_changes(spark, rows, [f"{version}/{name}.changes" for version in changes], key)
    return Store(**tables)


def _with_changes(spark: SparkSession, rows: DataFrame, folders: list[str], key: str) -> DataFrame:
    """``rows``, with those of changed keys replaced by the newest change of each."""
    if not folders:
        return rows
    kind = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema), "_version long, _replaced boolean"])
    changes = spark.read.schema(kind).parquet(*folders)
    newest = changes.where("_replaced").groupBy(F.col(key).alias("_key")).agg(F.max("_version").alias("_newest"))
    same = F.col(key).eqNullSafe(F.col("_key"))
    new_rows = changes.where(~F.col("_replaced")).join(newest, same & (F.col("_version") == F.col("_newest")), "left_semi")
    return rows.join(newest, same, "left_anti").unionByName(new_rows.select(*rows.columns))


def _claim_version(spark: SparkSession, root: str) -> tuple[int, str]:
    """A new version's number and folder, which no other writer can get.

    Creating the claim fails if another writer was faster; the next number is tried then.
    """
    existing = _versions(spark, root)
    number = existing[-1][0] + 1 if existing else 1
    while True:
        target = version_dir(root, number)
        fs, jtarget = _fs(spark, target)
        try:
            fs.create(jtarget.suffix("/" + CLAIM_MARKER), False).close()
            return number, target
        except Py4JJavaError as error:
            if "AlreadyExists" not in str(error.java_exception):
                raise
            number += 1


def _complete(spark: SparkSession, target: str, reports: dict[str, DataFrame] | None, marker: str | None) -> None:
    for name, df in (reports or {}).items():
        df.write.mode("errorifexists").parquet(f"{target}/{name}.parquet")
    fs, jtarget = _fs(spark, target)
    if marker:
        fs.create(jtarget.suffix("/" + marker), False).close()
    fs.create(jtarget.suffix("/" + COMPLETE_MARKER), False).close()


def write_store(
    spark: SparkSession,
    store: Store,
    root: str,
    reports: dict[str, DataFrame] | None = None,
    marker: str | None = None,
) -> tuple[str, DataFrame]:
    """Write all four tables as a new version; return (version path, row counts).

    ``reports`` are further tables to keep in the version, and ``marker`` an empty
    file; like the four tables they are there before the version is complete.

    The version number is one above the highest existing one, complete or
    not, and is claimed before anything is written, so a concurrent or crashed
    writer can never overwrite a version someone reads.
    """
    _, target = _claim_version(spark, root)
    for name, df in store.tables().items():
        df.select(*schemas.TABLES[name].fieldNames()).write.mode("errorifexists").parquet(
            f"{target}/{name}.parquet"
        )
    _complete(spark, target, reports, marker)
    return target, written_counts(spark, target)


def replace_rows(
    spark: SparkSession,
    root: str,
    changes: dict[str, tuple[DataFrame, DataFrame]],
    reports: dict[str, DataFrame] | None = None,
    marker: str | None = None,
) -> str:
    """Write a version in which the rows of some keys are replaced; return its path.

    ``changes`` gives, for each table that changes, the keys concerned (a frame
    with the key column) and all rows that they have from now on; a key without
    rows is deleted.  If two writers change one key, the higher version counts.
    """
    number, target = _claim_version(spark, root)
    for name, key in ROW_KEYS.items():
        schema = schemas.TABLES[name]
        keys, rows = changes.get(name) or [spark.createDataFrame([], schema)] * 2
        marks = keys.select(key).distinct().withColumn("_replaced", F.lit(True))
        rows = rows.select(*schema.fieldNames(), F.lit(False).alias("_replaced"))
        both = rows.unionByName(marks, allowMissingColumns=True).withColumn("_version", F.lit(number).cast("long"))
        both.write.mode("errorifexists").parquet(f"{target}/{name}.changes")
    _complete(spark, target, reports, marker)
    return target


def merge_changes(spark: SparkSession, root: str) -> None:
    """Write the newest state as a whole version if many versions of changes have come since the last one."""
    if len(_since_whole(spark, root)[1]) >= MAX_CHANGES:
        write_store(spark, read_store(spark, root), root)


def changed_keys(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The keys whose rows are not the same in both tables, repeated rows included."""

    def summary(df: DataFrame, side: str) -> DataFrame:
        # Null flags keep (null, 1) and (1, null) apart.
        row = F.xxhash64(*new.columns, *[F.col(c).isNull() for c in new.columns])
        parts = (F.count(F.lit(1)), F.bit_xor(row), F.sum(F.pmod(row, F.lit(1 << 31))))
        return df.groupBy(F.col(key).alias(f"{side}_key")).agg(F.struct(*parts).alias(side))

    both = summary(old, "old").join(summary(new, "new"), F.col("old_key").eqNullSafe(F.col("new_key")), "full")
    differs = both.where(~F.col("old").eqNullSafe(F.col("new")))
    return differs.select(F.coalesce("old_key", "new_key").alias(key))


def write_store_changes(
    spark: SparkSession,
    store: Store,
    root: str,
    reports: dict[str, DataFrame] | None = None,
    marker: str | None = None,
) -> str:
    """Make ``store`` the newest version, writing only keys whose rows changed; return its path.

    Every table of ``store`` is read twice.  The first version under ``root``, and each
    one after :data:`MAX_CHANGES` versions of changes, is a whole one.
    """
    whole, before = _since_whole(spark, root)
    if whole is None or len(before) >= MAX_CHANGES:
        return write_store(spark, store, root, reports, marker)[0]
    current = read_store(spark, root)
    changes = {}
    for name, key in ROW_KEYS.items():
        new = getattr(store, name)
        keys = changed_keys(getattr(current, name), new, key)
        wanted = keys.withColumnRenamed(key, "_key")
        changes[name] = keys, new.join(wanted, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    return replace_rows(spark, root, changes, reports, marker)


def written_counts(spark: SparkSession, version: str) -> DataFrame:
    """Rows per table of a written version, read back from its files."""
    parts = [
        spark.read.schema(schemas.TABLES[name])
        .parquet(f"{version}/{name}.parquet")
        .agg(F.count(F.lit(1)).alias("rows_written"))
        .select(F.lit(name).alias("table_name"), "rows_written")
        for name in schemas.STORE_TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def make_folder(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))
