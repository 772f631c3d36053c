"""Jobs that ingest, audit, export and publish sales extracts."""
