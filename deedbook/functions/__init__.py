"""Column expressions for the fields of a sale record."""
