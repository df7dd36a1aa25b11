"""Readers and writers: Parquet tables, raw call-record files, rosters, JDBC and report sinks."""
