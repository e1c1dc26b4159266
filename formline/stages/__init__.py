"""Individual pipeline stages that run over full tables and return their input alongside their output.

Use them to trace an unexpected value back to the stage that produced it. Each takes
``(spark, tables_dir)`` and calls the same function as the jobs.
"""
