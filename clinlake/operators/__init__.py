"""Generic table operators: quality rules, key checks, deduplication, ranking."""
