"""Readers and writers: CSV feeds, stored tables, the published summary and job state."""
