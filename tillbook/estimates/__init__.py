"""Approximate aggregations for very large inputs, using bounded-size sketches."""
