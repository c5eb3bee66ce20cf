"""Data sources: Parquet tables, ZIP archives, registry files and staged CSV files."""
