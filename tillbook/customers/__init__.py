"""Customer value and retention reports."""
