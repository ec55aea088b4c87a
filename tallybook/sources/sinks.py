"""Writers: season-partitioned report folders, reject folders, the append-only
ledger table and versioned tables rewritten as a whole."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallybook.sources.files import FileSystem

FILE_ROWS = 1_000_000  # of one partition value that a task writes


def one_file_per_value(df: DataFrame, by: str, order: list[str] | None = None) -> DataFrame:
    """Lays rows out so that a partitioned write makes one file per `by` value."""
    out = df.repartition(by)
    return out.sortWithinPartitions(by, *(order or []))


def write_partitioned(df: DataFrame, path: str, by: str, fmt: str = "csv",
                      order: list[str] | None = None) -> None:
    """Overwrites `path` with one folder per `by` value and one file per folder.
    CSV gets a header row; JSON is written as JSON lines."""
    writer = one_file_per_value(df, by, order).write.mode("overwrite").partitionBy(by)
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.format(fmt).save(path)


def append_rejects(df: DataFrame, path: str) -> None:
    """Adds rejected rows to an unpartitioned CSV folder with a header."""
    df.write.mode("append").option("header", "true").csv(path)


def stored_or_empty(spark: SparkSession, path: str, schema: str,
                    fmt: str = "parquet") -> DataFrame:
    """The table at `path` (Parquet, or CSV with a header), or an empty frame of
    `schema` if none exists yet."""
    if not FileSystem(spark, path).exists(path):
        return spark.createDataFrame([], schema)
    if fmt == "csv":
        return spark.read.schema(schema).option("header", "true").csv(path)
    return spark.read.schema(schema).parquet(path)


def append_new(df: DataFrame, path: str, key: str, schema: str,
               fmt: str = "parquet", partition_by: str | None = None) -> int:
    """Appends the rows of `df` whose `key` is not stored at `path` yet.

    Keys are content ids, so an exact replay of a batch (a rerun, a file seen
    twice, a redelivered message) appends nothing. The stored keys are read as
    one column and anti-joined, so the join shuffles only ids.

    With `partition_by` (a column of `df` that is a function of the key, such
    as a leg's month), the table is stored partitioned by it and only the
    stored partitions holding the batch's values are read: the list of values
    in one batch is small, and the stored table can be far larger than a batch.
    The batch is cached then, as its values are counted before it is written.

    The new rows are counted while they are written. One writer per table at a time.
    """
    spark = df.sparkSession
    written = Observation()
    count = F.count(F.lit(1)).alias("rows")
    exists = FileSystem(spark, path).exists(path)
    if partition_by is None:
        new = _not_stored(df, stored_or_empty(spark, path, schema, fmt), key) if exists else df
        new = new.observe(written, count)
        if fmt == "csv":
            append_rejects(new, path)
        else:
            new.write.mode("append").parquet(path)
        return written.get["rows"]
    batch = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = {value: n for value, n in batch.groupBy(partition_by).count().collect()}
        new = batch
        if exists:
            stored = stored_or_empty(spark, path, schema, fmt).filter(_one_of(partition_by, list(sizes)))
            new = _not_stored(batch, stored, key)
        (_spread(new, partition_by, key, sizes).observe(written, count).write.mode("append")
         .partitionBy(partition_by).parquet(path))
        return written.get["rows"]
    finally:
        batch.unpersist()


def _one_of(column: str, values: list[str | None]) -> Column:
    found = F.col(column).isin([v for v in values if v is not None])
    return found | F.col(column).isNull() if None in values else found


def _not_stored(df: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    return df.join(stored.select(key), key, "left_anti").select(*df.columns)


def _spread(df: DataFrame, by: str, key: str, sizes: dict[str | None, int]) -> DataFrame:
    """Deals rows out so that a partitioned write makes one file per `by` value, and several
    for a value with more than FILE_ROWS rows. `sizes` has the number of rows of each value."""
    # Powers of two, so that few cases are told apart however many values there are.
    parts = {value: 1 << ((n - 1) // FILE_ROWS).bit_length() for value, n in sizes.items()}
    part = F.lit(0)
    for n in sorted({*parts.values()} - {1}):
        split = _one_of(by, [value for value, k in parts.items() if k == n])
        part = F.when(split, F.pmod(F.xxhash64(key), F.lit(n)).cast("int")).otherwise(part)
    return df.repartition(by, part)


class VersionedTable:
    """A table rewritten whole, one folder per version (`v=<n>`), keeping old
    versions intact. A version counts once its write has committed (_SUCCESS),
    so a reader never sees a half-written version, and rewriting a version with
    the same input is a no-op in effect."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = FileSystem(spark, self.root)

    def path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def versions(self) -> list[int]:
        out = []
        for name in self._fs.children(self.root):
            if name.startswith("v=") and self._fs.exists(f"{self.root}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def latest(self) -> int | None:
        vs = self.versions()
        return vs[-1] if vs else None

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.path(version))

    def read(self, version: int | None = None, schema: str | None = None) -> DataFrame:
        v = self.latest() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(v))
