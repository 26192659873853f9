"""Sources and sinks: feed CSV, result Parquet, catalog tables and run manifests."""
