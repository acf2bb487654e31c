"""The batch jobs that build and maintain the published daily summary."""
