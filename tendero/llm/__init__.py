"""Training-data operators: filtering, near-duplicate removal, mixing, encoding."""
