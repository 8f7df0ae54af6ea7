"""Readers and writers: stored tables, delimited text, zip archives, JDBC, snapshots."""
