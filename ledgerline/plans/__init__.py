"""Whole queries and jobs over a folder of tables (``<name>.parquet`` files)."""
