"""Data quality checks on the feed's files, records and labels."""
