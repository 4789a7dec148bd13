"""Jobs that read a table as a stream. Rerunning with the same output directory processes only new data."""
