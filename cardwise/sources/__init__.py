"""Readers and writers: stored Parquet tables, raw JSON exports, JDBC, the
loan feed, and the warehouse the loaders replace."""
