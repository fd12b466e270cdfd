"""staylens: short-term-rental listing analytics on Spark DataFrames.

The package turns raw listing exports (CSV files of text fields) into a
listings table, keeps a history of dated availability snapshots through a
change-detecting upsert, and answers market questions over both tables.

Layout:
    functions/  column expressions shared by every job (lenient parsing,
                exact half-even rounding, the snapshot payload digest)
    sources/    reading the tables, the landing folder and raw CSV lines,
                and the versioned table store that publishes atomically
    operators/  DataFrame -> DataFrame reports and snapshot operators
    plans/      multi-step jobs: loads, the snapshot merge, report suites,
                and the (spark, tables_dir) entry points of every query
    streaming/  Structured Streaming versions of the load, the upsert and
                three reports
"""

__version__ = "0.1.0"
