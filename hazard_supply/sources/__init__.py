"""Readers and writers: landed snapshots, facility lines, archive, curated tables, report."""
