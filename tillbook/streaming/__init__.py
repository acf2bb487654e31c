"""Structured Streaming jobs.

None of these jobs uses a watermark. The feed contains records that arrive weeks late and records
dated far in the future. A single future-dated record would advance the watermark past all
legitimate records.
"""
