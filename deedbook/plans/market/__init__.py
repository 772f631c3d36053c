"""Market reports: volumes, price levels, indices, repeat sales and valuations."""
