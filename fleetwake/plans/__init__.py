"""Jobs that read tables, apply operators and write the results to tables."""
