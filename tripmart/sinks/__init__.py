"""Table writes: create if absent, replace, append, partition overwrite, JSON and CSV output."""
