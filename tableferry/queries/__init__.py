"""Predefined queries over a folder of Parquet tables, each taking ``(spark, data_dir)``.

They apply the library to a ledger, a device table and an exported text warehouse, and serve as
usage examples. Queries that write data use an isolated database under the shared folder. The
``*_sql`` modules provide equivalent DuckDB queries to validate the results independently.
"""
