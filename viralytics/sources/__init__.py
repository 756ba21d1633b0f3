"""Declared schemas, table readers and report/table writers."""
