"""Sources and sinks: raw tables, CSV scans, bronze landing and versioned Parquet tables."""
