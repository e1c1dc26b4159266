"""Data sources and sinks: input tables, CSV files, output stores and scratch space."""
