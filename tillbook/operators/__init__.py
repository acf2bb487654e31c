"""Reusable DataFrame operators shared across jobs and designed to handle data skew."""
