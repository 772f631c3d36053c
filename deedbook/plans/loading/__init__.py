"""Historical loads and monthly updates of the property store."""
