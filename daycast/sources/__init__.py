"""Sources and sinks: landed CSV parsing and the versioned Parquet table store."""
