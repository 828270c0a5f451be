"""Table schemas, raw readers, CSV landing and atomic publishing."""
