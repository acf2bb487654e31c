"""Warehouse tables and maintenance: month-end close, star schema, compaction and PII erasure."""
