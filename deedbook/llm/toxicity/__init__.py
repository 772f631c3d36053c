"""Toxicity scoring with a weighted finite-state grammar of insults and threats."""
