"""tallybook: season leaderboards over ball-by-ball cricket data and a validated
accounting ledger built from file feeds, a message queue and journal vouchers,
written as Spark DataFrame and Structured Streaming jobs.

Layout:
  sources/    table schemas, readers and sinks (CSV, JSON, Parquet, Avro)
  functions/  column expressions (rates, dates, seasons, ids)
  operators/  reusable DataFrame transforms (shaping, aggregation, ranking, graphs)
  plans/      the reports and ledger jobs, each a DataFrame -> DataFrame function
  streaming/  Structured Streaming versions of the ingest and maintenance jobs
  queries.py  one function per named query taking (spark, data_dir)
"""

__version__ = "0.1.0"
