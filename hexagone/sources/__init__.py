"""Readers and writers: source tables, file feeds, JDBC snapshots, the versioned lake, export."""
