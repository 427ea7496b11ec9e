"""Output sinks: keyed tables in Parquet or a database, and the search index."""
