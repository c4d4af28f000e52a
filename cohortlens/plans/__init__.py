"""Named queries. Each takes a SparkSession and the HR data directory and returns a DataFrame."""
