"""Built-in reports and jobs. Each takes a SparkSession and a data directory and returns a DataFrame."""
