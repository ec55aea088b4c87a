"""Landing folders read in batches, each file archived once its batch is stored."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.sources.files import AVRO_FORMAT, FileSystem

COMMIT_SCHEMA = "file string, batch string"
MOVES = 16  # files that move at the same time


class LandingFolder:
    """Files that arrive under `landing` and move to `archive` after their batch.

    A batch is stored first, then the names of its files are committed to `commits`, then the
    files move. If a run stops before the commit, the next one reads the same files again, so
    storing must be safe to repeat. If it stops after the commit, the next run only moves
    what is left. Each batch has a folder in the archive, so names may come again.
    """

    def __init__(self, spark: SparkSession, landing: str, archive: str, commits: str):
        self.spark = spark
        self.landing, self.archive, self.commits = (p.rstrip("/") for p in (landing, archive, commits))
        self._files = FileSystem(spark, landing)

    def _archive_committed(self, waiting: list[str]) -> list[str]:
        """Moves those of the waiting files that a committed batch has read. Returns the others."""
        if not waiting or not self._files.exists(self.commits):
            return waiting
        names = self.spark.createDataFrame([(name,) for name in waiting], "file string")
        committed = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits)

        def archive(row) -> str | None:
            # A name that has come again since lies in the archive already and stays here.
            target = f"{self.archive}/{row.batch}/{row.file}"
            if self._files.exists(target):
                return None
            self._files.move(f"{self.landing}/{row.file}", target)
            return row.file

        with ThreadPoolExecutor(MOVES) as pool:
            moved = set(pool.map(archive, committed.join(names, "file", "left_semi").collect()))
        return [name for name in waiting if name not in moved]

    def process(self, schema: str, fmt: str, store: Callable[[DataFrame], object]) -> int:
        """Stores the rows of all files that have arrived, then archives these files. Returns
        their number."""
        names = self._archive_committed(self._files.files(self.landing))
        if not names:
            return 0
        rows = (self.spark.read.format(AVRO_FORMAT if fmt == "avro" else fmt).schema(schema)
                .load([f"{self.landing}/{name}" for name in names]))
        store(rows)
        batch = self.spark.createDataFrame([(name,) for name in names], "file string").withColumn(
            "batch", F.lit(uuid.uuid4().hex))
        batch.coalesce(1).write.mode("append").parquet(self.commits)
        self._archive_committed(names)
        return len(names)
