"""Data quality: profiles, rule checks, suspicious keys and address repair."""
