"""The retail jobs, composed from the generic operators."""
