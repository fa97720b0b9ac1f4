"""End-to-end jobs. Each ``run_<name>(spark, tables_dir)`` reads the input tables
from ``tables_dir`` and returns the job's result as a DataFrame."""
