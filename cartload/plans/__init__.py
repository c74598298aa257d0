"""Named queries: each takes a SparkSession and a data directory and returns a DataFrame.

Queries only wire together tables, operators and default parameters. Those that persist output write
under `output_dir`, or to a new scratch directory, and return the data read back from there.
"""
