"""Warehouse entry points for every job and report: ``function(spark, data_dir) -> DataFrame``.

File-based jobs run on a new site in scratch space, after their input files are restored from the
warehouse. Each module has a ``*_sql`` counterpart with equivalent DuckDB queries, written
independently of the Spark code; the tests compare their results.
"""
