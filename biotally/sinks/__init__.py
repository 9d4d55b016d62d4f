"""Writers for CSV reports and logs, the compacted table, and tables that support upserts."""
