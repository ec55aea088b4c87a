"""Readers, sinks and column functions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tallybook.functions.columns import (content_id, feed_date, object_uri, overs_notation, rate,
                                         route_label, season_year, utc_date, utc_hour)
from tallybook.operators.shaping import apply_mapping, flatten_lines
from tallybook.sources.files import read_avro, read_csv
from tallybook.sources.sinks import VersionedTable, write_partitioned


def test_csv_dialect_and_recursive_read(spark, scratch):
    folder = os.path.join(scratch, "csv", "nested")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write("a;b\n'x;1';2\ny;3\n")
    df = read_csv(spark, os.path.join(scratch, "csv"), "a string, b int", sep=";", quote="'",
                  recursive=True)
    assert sorted(tuple(r) for r in df.collect()) == [("x;1", 2), ("y", 3)]


def test_avro_round_trip(spark, scratch):
    rows = [("f1", "77", "01-Jan-20", Decimal("1.50"), None, Decimal("0.01"))]
    schema = ("file_name string, Tran_ref_id string, Transaction_dt string, "
              "amt decimal(18,2), gst decimal(18,2), custom_duty decimal(18,2)")
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "avro")
    df.write.format("org.apache.spark.sql.avro.AvroFileFormat").save(path)
    back = read_avro(spark, path, schema)
    assert [tuple(r) for r in back.collect()] == rows


def test_apply_mapping_selects_renames_and_casts(spark):
    df = spark.createDataFrame([("1", "2.5", "x")], "a string, b string, c string")
    out = apply_mapping(df, [("a", "string", "id", "bigint"), ("b", "string", "v", "double")])
    assert out.columns == ["id", "v"]
    assert tuple(out.first()) == (1, 2.5)


def test_partitioned_write_makes_one_file_per_value(spark, scratch):
    # A comma and a slash in values exercise CSV quoting and folder-name escaping.
    rows = [(i, f"2007/0{i % 3}", f"Ground {i}, City") for i in range(30)]
    df = spark.createDataFrame(rows, "pos bigint, season string, venue string").repartition(5)
    path = os.path.join(scratch, "out")
    write_partitioned(df, path, "season", "csv", order=["pos"])
    folders = [d for d in os.listdir(path) if d.startswith("season=")]
    assert len(folders) == 3
    for d in folders:
        assert len([f for f in os.listdir(os.path.join(path, d)) if f.endswith(".csv")]) == 1
    back = read_csv(spark, path, "pos bigint, venue string, season string")
    assert sorted((r.pos, r.season, r.venue) for r in back.collect()) == sorted(rows)


def test_versioned_table_reads_only_committed_versions(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "t"))
    assert table.latest() is None
    table.write(spark.createDataFrame([(1,)], "x int"), 0)
    table.write(spark.createDataFrame([(2,)], "x int"), 3)
    os.makedirs(os.path.join(scratch, "t", "v=7"))  # a version whose write never committed
    assert table.versions() == [0, 3]
    assert [r.x for r in table.read().collect()] == [2]


def test_column_functions(spark):
    df = spark.createDataFrame(
        [("2020/21", "05-Jan-98", "landing/My+File%2B(1).PARQUET.parquet", 22, 157, 100)],
        "season string, d string, key string, balls int, n int, den int")
    row = df.select(
        season_year("season").alias("year"), feed_date("d").alias("date"),
        object_uri(F.lit("bucket"), "key").alias("uri"), overs_notation("balls").alias("ov"),
        rate("n", "den").alias("r"), rate("n", F.lit(0)).alias("none")).first()
    assert row.year == 2020
    assert row.date == dt.date(2098, 1, 5)
    assert row.uri == "s3://bucket/landing/My File+(1).PARQUET.parquet"
    assert row.ov == 3.4
    assert row.r == 1.57
    assert row.none is None
    routes = spark.createDataFrame([("a/PARQUET.csv",), ("x.avro.parquet",), ("y.avro",)], "u string")
    assert [r[0] for r in routes.select(route_label("u")).collect()] == [
        "unsupported", "parquet", "avro"]


def test_rates_round_half_up_exactly(spark):
    df = spark.createDataFrame([(201, 200), (1, 8), (2, 3)], "n bigint, d bigint")
    assert [r[0] for r in df.select(rate("n", "d")).collect()] == [1.01, 0.13, 0.67]


def test_content_id_separates_null_empty_and_separators(spark):
    rows = [(None, "a"), ("", "a"), ("a|", "b"), ("a", "|b"), ("a", None)]
    df = spark.createDataFrame(rows, "x string, y string")
    ids = [r[0] for r in df.select(content_id("x", "y")).collect()]
    assert len(set(ids)) == len(rows)


def test_utc_day_and_hour_ignore_session_zone(spark):
    ts = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(utc_date("t").alias("d"),
                        F.unix_seconds(utc_hour("t")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.d == dt.date(2024, 1, 1)
    assert row.h == int(dt.datetime(2024, 1, 1, 23, tzinfo=dt.timezone.utc).timestamp())


def test_flatten_lines_positions_and_null_lists(spark):
    schema = "no string, d array<struct<a:string>>, c array<struct<a:string>>"
    df = spark.createDataFrame([("J1", [{"a": "x"}, {"a": "y"}], None)], schema)
    out = flatten_lines(df, [("d", "D"), ("c", "C")]).collect()
    assert [(r.side, r.line_no, r.a) for r in out] == [("D", 1, "x"), ("D", 2, "y")]
