"""Readers for the inputs: Parquet tables, CSV exports, file listings, landings."""
