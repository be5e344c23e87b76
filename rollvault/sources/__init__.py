"""Table schemas and file I/O."""
