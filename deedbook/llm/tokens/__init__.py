"""Tokenization, detokenization and binary storage of token IDs."""
