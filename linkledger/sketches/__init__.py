"""Approximate aggregations using bounded-size sketches, for inputs where exact results are too expensive."""
