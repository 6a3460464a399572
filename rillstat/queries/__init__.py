"""Predefined reports over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Reports that also write files accept an ``output_dir``. If it is omitted, the files are temporary and
last only for the lifetime of the application.

Reports that can be expressed in plain SQL have a reference query alongside them, as a ``*_SQL`` constant
in DuckDB's dialect. The library never runs these; the tests compare each report with its reference query.
"""
