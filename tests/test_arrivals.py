"""Landing folders: files are archived after their batch, also when a run was stopped."""

from __future__ import annotations

import os
import threading

import pytest

from tallybook.plans import feeds, jobs
from tallybook.plans.legs import read_ledger
from tallybook.sources import sinks
from tallybook.sources.arrivals import LandingFolder
from tallybook.sources.tables import SCHEMAS


@pytest.fixture()
def arrive(spark, scratch):
    def write(name, *references):
        rows = [("f", "C", "01-Jan-20", 1, 2, 3, reference) for reference in references]
        (spark.createDataFrame(rows, SCHEMAS["parquet_feed"].replace("decimal(18,2)", "int"))
         .selectExpr("file_name", "code", "tdate", *[f"CAST({c} AS decimal(18,2)) AS {c}" for c in
                                                     ("trn_amount", "vat", "excise_duty")], "trnrefid")
         .coalesce(1).write.mode("overwrite").parquet(f"{scratch}/landing/{name}"))
    return write


def data_files(path):
    return [f for _, _, names in os.walk(path) for f in names if f.endswith(".parquet")]


def test_files_are_archived_once_stored(spark, scratch, arrive, monkeypatch):
    folder = LandingFolder(spark, f"{scratch}/landing", f"{scratch}/archive", f"{scratch}/commits")

    def ingest():
        return jobs.ingest_landing_folder(folder, feeds.PARQUET_FEED, f"{scratch}/ledger", f"{scratch}/rejects")

    def legs():
        return read_ledger(spark, f"{scratch}/ledger").count()

    assert ingest() == 0
    arrive("a", "r1", "r2")
    arrive("b/c", "r3")
    assert ingest() == 2
    assert (legs(), len(data_files(f"{scratch}/landing")), len(data_files(f"{scratch}/archive"))) == (9, 0, 2)

    arrive("d", "r4")
    with monkeypatch.context() as stopped:  # stored and committed, but not moved
        stopped.setattr(folder._files, "move", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            ingest()
    assert (legs(), len(data_files(f"{scratch}/landing"))) == (12, 1)
    arrive("e", "r5")
    assert ingest() == 1  # only the new file is read; the other one just moves
    assert (legs(), len(data_files(f"{scratch}/landing")), len(data_files(f"{scratch}/archive"))) == (15, 0, 4)


def test_a_folder_is_listed_once(spark, scratch, arrive, monkeypatch):
    folder = LandingFolder(spark, f"{scratch}/landing", f"{scratch}/archive", f"{scratch}/commits")
    arrive("a/b", "r1")
    arrive("c", "r2")
    listed, files = [], folder._files.files
    monkeypatch.setattr(folder._files, "files", lambda path: listed.append(path) or files(path))
    assert folder.process(SCHEMAS["parquet_feed"], "parquet", lambda rows: rows.count()) == 2
    assert listed == [f"{scratch}/landing"]
    assert files(f"{scratch}/landing") == []


def test_files_move_side_by_side(spark, scratch, arrive, monkeypatch):
    folder = LandingFolder(spark, f"{scratch}/landing", f"{scratch}/archive", f"{scratch}/commits")
    arrive("a", "r1")
    arrive("b", "r2")
    both, move = threading.Barrier(2, timeout=20), folder._files.move
    monkeypatch.setattr(folder._files, "move", lambda *paths: (both.wait(), move(*paths)))
    assert folder.process(SCHEMAS["parquet_feed"], "parquet", lambda rows: rows.count()) == 2
    assert len(data_files(f"{scratch}/archive")) == 2


@pytest.mark.parametrize("by", [None, "month"])
def test_new_rows_are_counted_while_they_are_written(spark, scratch, monkeypatch, by):
    schema = "id string, month string"

    def batch(n):
        return spark.range(n).selectExpr("CAST(id AS string) AS id", "IF(id % 4 = 0, NULL, IF(id < 90, 'a', 'b')) AS month")

    cached, persist = [], type(batch(1)).persist
    monkeypatch.setattr(type(batch(1)), "persist", lambda df, *level: cached.append(df) or persist(df, *level))
    monkeypatch.setattr(sinks, "FILE_ROWS", 20)
    added = [sinks.append_new(batch(n), f"{scratch}/table", "id", schema, partition_by=by) for n in (0, 100, 100, 130)]
    assert added == [0, 100, 0, 30]
    assert len(cached) == (4 if by else 0)  # the batch, not its new rows once more
    stored = spark.read.schema(schema).parquet(f"{scratch}/table")
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, batch(130).collect()), key=str)
