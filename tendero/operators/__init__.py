"""Generic DataFrame building blocks: picks, rankings, ids, merges, checks."""
