"""Structured Streaming jobs that process the monthly files incrementally as they arrive."""
