"""Batch jobs and reports.

``run_*`` functions are jobs: they take DataFrames and a ``Store`` and publish tables to that store.
Functions with the signature ``(spark, tables_dir)`` read the input tables from a directory and return one result;
any intermediate output is written to shared scratch space.
"""
