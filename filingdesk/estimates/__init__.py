"""Sketches for low-cost approximate queries with known error bounds, and audit sampling."""
