"""Single-call entry points for every job and report: ``query(spark, data_dir) -> DataFrame``.

``data_dir`` is a directory of ``NAME.parquet`` tables and is never modified. Queries that write
use a private copy under ``spark.checkpoint.dir``, so they are safe for experimentation. For jobs
that persist their results, see ``thermcast.plans`` and the CLI.

Where a result can be expressed in SQL, the matching ``*_sql`` module has a DuckDB reference query.
"""
