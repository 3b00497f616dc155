"""Named jobs over an extract location.

Each job is a function ``(spark, location) -> DataFrame`` that reads the
extract tables it needs from ``location`` and returns its report lazily.
Where a job's result can be stated in plain SQL, the module beside it holds
that statement as a constant named after what it computes; the tests run it
in DuckDB over the same Parquet files and compare.
"""
