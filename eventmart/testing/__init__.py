"""Helpers for checking jobs against reference SQL run by DuckDB on the same Parquet tables."""

from eventmart.testing.compare import compare_frames, duckdb_rows, normalize_rows, spark_rows

__all__ = ["compare_frames", "duckdb_rows", "normalize_rows", "spark_rows"]
