"""Language identification that combines text with page-level and host-level signals."""
