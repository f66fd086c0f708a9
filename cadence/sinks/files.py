"""Writers for Parquet tables and quoted CSV.

Partitioned writes are rebalanced on their partition columns first: AQE splits a partition
value that holds a large share of the rows over several tasks, and each task writes few
directories, so a hot value neither stalls one task nor makes many tiny files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from cadence.session import run_folder

# Of Parquet files. Files with long texts come out much smaller than with Spark's default.
COMPRESSION = "zstd"


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    rebalance: bool = True,
    many_folders: bool = False,
) -> str:
    """Write ``df`` to ``path``.

    Partitioned writes are rebalanced on the partition columns unless ``rebalance`` is
    False, which suits rows already range-partitioned on a key that orders the partition
    values (a fact numbered in time order writes few files per task without a shuffle).
    ``many_folders`` suits partition columns with so many values that a folder holds only a few
    rows: making the folders then takes longer than writing the rows, so the values are dealt
    evenly over ``spark.sql.shuffle.partitions`` tasks, however few bytes each gets.

    ``mode='overwrite'`` replaces the whole table, partitions without new rows included;
    :func:`replace_partitions` replaces some. ``mode='append'`` adds files and keeps existing
    ones.
    """
    if many_folders:
        writer_df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_by)
    else:
        writer_df = df.hint("rebalance", *partition_by) if partition_by and rebalance else df
    writer = writer_df.write.mode(mode).format(fmt).option("partitionOverwriteMode", "static")
    if fmt == "parquet":
        writer = writer.option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


# The folders that each open block of intermediates_removed has made, outermost first.
_made: ContextVar[tuple[list[tuple[SparkSession, str]], ...]] = ContextVar("made", default=())


def materialize(df: DataFrame, label: str = "stage", keep: bool = False) -> DataFrame:
    """Write ``df`` as Parquet into a new folder below the shared checkpoint folder and read
    it back: the lineage is cut, later steps read compact columnar rows instead of
    recomputing (or re-parsing) their inputs, and a lost executor resumes from the files.

    Within :func:`intermediates_removed` the folder is removed at the end of the block;
    ``keep`` leaves it to the block around that one, or for good if there is none."""
    spark = df.sparkSession
    path = run_folder(spark, f"materialized/{label}")
    blocks = _made.get()[: -1 if keep else None]
    if blocks:
        blocks[-1].append((spark, path))
    df.write.option("compression", COMPRESSION).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def intermediates_removed() -> Iterator[None]:
    """At the end of the block, or of each call of a function decorated with it, remove what
    :func:`materialize` wrote inside. No DataFrame that is used later may read from it."""
    made: list[tuple[SparkSession, str]] = []
    token = _made.set((*_made.get(), made))
    try:
        yield
    finally:
        _made.reset(token)
        for spark, path in made:
            _remove(spark, path)


def _remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that this module made earlier in the same run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def set_aside(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Hold ``df`` in a folder of its own while the table it was read from is overwritten.

    The folder is removed when the block has succeeded. If it fails, the rows stay there and
    the error names the folder, so that a half-overwritten table can be completed from it."""
    spark = df.sparkSession
    path = run_folder(spark, f"aside/{label}")
    df.write.option("compression", COMPRESSION).parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    except Exception as error:
        error.add_note(f"the rows that were to be written are kept in {path}")
        raise
    _remove(spark, path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], rebalance: bool = True) -> str:
    """Overwrite only the partitions that ``df`` has rows for; other partitions are kept."""
    writer_df = df.hint("rebalance", *partition_by) if rebalance else df
    (
        writer_df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", COMPRESSION)
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return path


def refresh_partitions(df: DataFrame, path: str, partition_by: Sequence[str], touched: Sequence[Row], rebalance: bool = True) -> None:
    """Overwrite the partitions ``touched`` with the rows of ``df``; those that it has no row for
    are left empty. The partition values are numbers or plain words, or missing."""
    replace_partitions(df, path, partition_by, rebalance)
    filled = {tuple(row) for row in df.select(*partition_by).distinct().collect()}
    for row in touched:
        values = [row[c] for c in partition_by]
        if tuple(values) not in filled:
            folder = "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(partition_by, values, strict=True))
            df.where("false").drop(*partition_by).write.mode("overwrite").parquet(f"{path}/{folder}")


def read_back(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a written table with its declared schema (partition columns included), columns
    in the schema's order."""
    return spark.read.schema(schema).format(fmt).load(path).select(*schema.fieldNames())


def create_namespace(spark: SparkSession, namespace: str, root: str) -> None:
    """Create the database ``namespace`` if absent, with its default location below ``root``
    (never in the process's working folder)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{root.rstrip('/')}/{namespace}.db'")


def publish_version(
    spark: SparkSession,
    table: str,
    df: DataFrame,
    root: str,
    partition_by: Sequence[str] = (),
    rebalance: bool = True,
) -> str:
    """Write ``df`` as a new version folder below ``root``, then point ``table`` at it.

    The previous version stays intact until the switch, so a failed write never leaves the
    table empty or half-written, and a merge may read the table it replaces.
    """
    path = f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"
    write_table(df, path, "overwrite", partition_by, rebalance=rebalance)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {_quoted(table)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        create_table(spark, table, path, df.schema, partition_by)
    return path


def _quoted(table: str) -> str:
    return ".".join(f"`{part}`" for part in table.split("."))


def create_table(spark: SparkSession, table: str, path: str, schema: StructType, partition_by: Sequence[str] = ()) -> None:
    """Create the Parquet table ``table`` over the files at ``path``.

    Its partitions are those found there, not a list in the catalog: a changed location
    switches all of them at once, and none of the old ones stays."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    listed = "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(listed)
    spark.conf.set(listed, "false")
    try:
        spark.sql(f"CREATE TABLE {_quoted(table)} ({columns}) USING parquet {parts} LOCATION '{path}'")
    finally:
        spark.conf.set(listed, before)


def write_csv_quoted(df: DataFrame, path: str) -> str:
    """Write CSV with a header and every field quoted; spaces kept; quotes doubled.

    The files are written in parallel into one folder that reads back as one CSV dataset.
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("quoteAll", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return path


def write_clustered(
    df: DataFrame,
    table: str,
    path: str,
    bucket_by: Sequence[str],
    sort_by: Sequence[str],
    buckets: int,
) -> str:
    """Store ``df`` as table ``table`` at ``path``: rows grouped into ``buckets`` by the
    partition key and sorted by the clustering columns within each bucket. A filter on a
    single bucket column then reads only its bucket.

    Rows are first rebalanced on the bucket columns, so each write task holds whole buckets
    (one file per bucket instead of one per task and bucket) and AQE splits a bucket with a
    hot key over several tasks. The layouts line up when ``buckets`` equals
    ``spark.sql.shuffle.partitions``.
    """
    (
        df.hint("rebalance", *bucket_by).write.mode("overwrite")
        .bucketBy(buckets, *bucket_by)
        .sortBy(*sort_by)
        .option("path", path)
        .format("parquet")
        .saveAsTable(table)
    )
    return path


def version_path(root: str, version: int) -> str:
    """The folder of table version ``version`` below ``root``."""
    return f"{root.rstrip('/')}/version={version:012d}"


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """The newest completely written version folder below ``root`` (one holding a
    ``_SUCCESS`` marker), optionally older than ``before``; None when there is none."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(conf)
    if not fs.exists(base):
        return None
    best = None
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("version=")):
            continue
        number = int(name.split("=", 1)[1])
        if before is not None and number >= before:
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        if best is None or number > best:
            best = number
    return None if best is None else version_path(root, best)
