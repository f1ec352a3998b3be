"""Example jobs over a directory of January 2024 tables, each a function of ``(spark, data_dir)``.

Together they exercise every part of the library. Jobs that write data use a new directory under
``spark.checkpoint.dir``, and jobs that deliver metrics use a stub receiver. Each module has a companion ending in
``_sql`` with equivalent queries in plain DuckDB SQL, used by the tests.
"""
