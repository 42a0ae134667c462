"""Parse landed downloads into flat tables and persist results to files or a database."""
