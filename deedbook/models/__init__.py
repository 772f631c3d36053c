"""Models trained on historical sales and evaluated on later ones."""
