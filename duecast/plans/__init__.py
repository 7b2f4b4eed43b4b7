"""Predefined queries over the bank's tables, each a function of ``(spark, data_dir)``.

``data_dir`` contains one Parquet dataset per table. Queries that write data use a new directory
under ``spark.checkpoint.dir``. Each query module has a matching ``*_sql`` module with equivalent
DuckDB SQL, and the tests compare their results.
"""
