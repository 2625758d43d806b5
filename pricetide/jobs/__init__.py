"""Job entry points. Each takes a SparkSession and an input directory, and returns its main result.

Jobs that write output also take an ``output_dir``, under which they overwrite their own tables. It defaults to a
new directory inside ``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with equivalent
DuckDB reference queries, which the tests compare against the job results.
"""
