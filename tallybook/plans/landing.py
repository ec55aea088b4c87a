"""Storage notifications about landing files: routing and daily volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.columns import object_uri, route_label, utc_date


def route_files(file_events: DataFrame) -> DataFrame:
    """One row per distinct event: the decoded file URI and its route.

    A repeated event is an exact copy, so distinct rows are one per event_id."""
    uri = object_uri("bucket", "object_key")
    return (file_events.distinct()
            .select("event_id", "event_time", uri.alias("uri"))
            .withColumn("route", route_label("uri")))


def daily_volume(file_events: DataFrame) -> DataFrame:
    """Files and bytes landing per UTC day and route."""
    events = file_events.distinct().select(
        utc_date("event_time").alias("day"),
        route_label(object_uri("bucket", "object_key")).alias("route"), "size_bytes")
    return events.groupBy("day", "route").agg(F.count(F.lit(1)).alias("files"),
                                              F.sum("size_bytes").alias("bytes"))


# Reference SQL (DuckDB dialect).

_ROUTED_SQL = """
WITH e AS (SELECT DISTINCT * FROM file_events),
r AS (
  SELECT *, 's3://' || bucket || '/' || url_decode(replace(object_key, '+', ' ')) AS uri FROM e)
"""

LANDING_FILE_ROUTER_SQL = _ROUTED_SQL + """
SELECT event_id, event_time, uri,
       CASE WHEN contains(uri, 'parquet') THEN 'parquet' WHEN contains(uri, 'avro') THEN 'avro'
            ELSE 'unsupported' END AS route
FROM r
"""

FILE_ARRIVAL_DAILY_VOLUME_SQL = _ROUTED_SQL + """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
       CASE WHEN contains(uri, 'parquet') THEN 'parquet' WHEN contains(uri, 'avro') THEN 'avro'
            ELSE 'unsupported' END AS route,
       count(*) AS files, sum(size_bytes) AS bytes
FROM r GROUP BY ALL
"""
