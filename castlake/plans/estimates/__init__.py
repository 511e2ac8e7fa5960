"""Approximate aggregations using mergeable sketches, with a single scan and a bounded shuffle size."""
