"""functions of the inventory engine."""
