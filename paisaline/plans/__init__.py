"""Domain jobs composed from the generic operators."""
