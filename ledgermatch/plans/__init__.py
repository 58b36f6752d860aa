"""plans of the inventory engine."""
