"""Ready-to-run jobs over a folder of stored tables.

Each job is a function `(spark, tables_dir) -> DataFrame` that reads the tables it needs from
`tables_dir` (`<name>.parquet` each) and returns its result lazily. Jobs that write (loads,
upserts, snapshots) write into a fresh folder under the session's shared checkpoint folder
and return what they read back.
"""
