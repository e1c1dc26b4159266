"""Streaming jobs that incrementally update stored tables.

Results can be amended or scraped months late, so no job sets a watermark or drops late data.
Each ``*_job`` function returns a writer that can be started with any trigger. Functions that take
``(spark, tables_dir)`` replay a stored table through the corresponding job and return the final table.
"""
