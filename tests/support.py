"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib

import duckdb

TABLES = ["deliveries", "matches", "parquet_feed", "avro_feed", "queue_messages", "file_events",
          "accounts", "account_requests", "vouchers", "search_requests"]

PLAN_MODULES = ["batting", "bowling", "feeds", "messages", "vouchers", "ledger", "accounts", "jobs",
                "search", "landing", "innings", "players", "match_sheet", "audits", "books", "squads"]


def reference_sql() -> dict[str, str]:
    """Every public *_SQL constant of the plan modules, keyed by query name."""
    out = {}
    for name in PLAN_MODULES:
        mod = importlib.import_module(f"tallybook.plans.{name}")
        for key, value in vars(mod).items():
            if key.endswith("_SQL") and not key.startswith("_") and isinstance(value, str):
                out[key[:-4].lower()] = value
    return out


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)
