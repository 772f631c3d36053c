"""Approximate queries with stated error bounds, based on sketches and samples."""
