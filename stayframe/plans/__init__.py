"""End-to-end jobs that compose the operators to process a delivery of ICU extracts.

Each job takes a SparkSession and either a delivery directory or an open `Study`, and returns a DataFrame.
"""
