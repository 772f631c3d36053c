"""Secret detection and redaction, using a trigram index to skip rules that cannot match a text."""
