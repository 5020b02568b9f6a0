"""Jobs: each reads the landed tables from a folder, chains operators and
returns (and where it publishes, writes) its result.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
contract defaults; jobs that write take ``out_dir`` and otherwise write below
the shared folder named by ``spark.checkpoint.dir``.
"""
