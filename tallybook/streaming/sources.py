"""Streaming readers over Parquet folders, with the declared table schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallybook.session import join_path
from tallybook.sources.files import AVRO_FORMAT
from tallybook.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the table `<name>.parquet` in `data_dir`, be it one file or a folder of
    part files (the file source takes a pattern where it does not take a file)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(join_path(data_dir, f"{name}.parque[t]"))


def folder_stream(spark: SparkSession, folder: str, schema: str, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None,
                  archive_dir: str | None = None) -> DataFrame:
    """Streams every file arriving anywhere under `folder`.

    With `archive_dir`, each file is moved there once the batch that read it
    has committed (Spark's cleanSource=archive), never before.
    """
    reader = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
              .format(AVRO_FORMAT if fmt == "avro" else fmt))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.load(folder)


def run_until_done(query: StreamingQuery) -> None:
    """Waits for an availableNow query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
