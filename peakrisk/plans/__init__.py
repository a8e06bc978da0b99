"""Batch jobs. Each takes a SparkSession and a source folder, and returns its result as a DataFrame."""
