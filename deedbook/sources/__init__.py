"""Readers and writers for extracts, JSON Lines, input tables and the property store."""
