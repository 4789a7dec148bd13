"""Jobs on a table of dense vectors."""
