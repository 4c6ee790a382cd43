"""Batch jobs that read input tables and write tables, CSV files and reports to an output folder."""
