"""Readers and writers at the edges: landing tables, drop folders, JDBC, catalog."""
