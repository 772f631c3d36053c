"""Entity resolution for properties: keys, IDs, lookups and address history."""
