"""Readers for Parquet tables, message topics, paginated web feeds, CSV reports and CPU logs."""
