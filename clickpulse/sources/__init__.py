"""Readers and writers: input tables, catalog tables, JSON lines and TSV."""
