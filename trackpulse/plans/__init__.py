"""End-to-end jobs. Each takes a SparkSession and the folder holding the
tables (``{folder}/{name}.parquet``), plus parameters with defaults, and
returns its result as a DataFrame."""
