"""I/O for input tables, CSV exports, stored datasets, databases and scratch space."""
