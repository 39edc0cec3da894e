"""Readers and writers: declared-schema table scans and snapshot tables."""
