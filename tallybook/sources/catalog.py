"""CSV exports into tables that other jobs read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybook.session import run_dir

# Quotes are doubled inside quotes, so backslashes and line breaks are plain text, and an
# empty field is NULL while "" is the empty text. A value keeps its outer spaces.
CSV_DIALECT = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "lineSep": "\n",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# What the parser puts for an empty field, so that it differs from a quoted empty text.
NOTHING = "\0"


def write_csv_export(df: DataFrame, path: str, *folders: str) -> None:
    """Replaces `path` with CSV files that `load_csv_table` reads back unchanged, in nested
    folders by the values of `folders`."""
    df.write.mode("overwrite").options(**CSV_DIALECT).partitionBy(*folders).csv(path)


def load_csv_table(spark: SparkSession, path: str, schema: str, table: str) -> DataFrame:
    """Loads every CSV file under `path`, nested folders included, into the catalog table
    `table` and returns that table.

    A damaged row or an unexpected header ends the load. Rows go to a new folder first and
    the name moves there once all are stored, so a rerun replaces the table as a whole.
    """
    rows = (spark.read.options(**CSV_DIALECT, multiLine="true", nullValue=NOTHING,
                               mode="FAILFAST", enforceSchema="false", recursiveFileLookup="true")
            .schema(schema).csv(path))
    folder = run_dir(spark, "tables")
    rows.write.parquet(folder)
    stored = spark.read.schema(schema).parquet(folder)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=folder, source="parquet", schema=stored.schema)
    return spark.table(table)
