"""Column expression helpers. All use only built-in Spark functions and take column names as arguments."""
