"""Predefined jobs and reports for the feeds of a trademark register.

Each takes a SparkSession and the folder containing the register's Parquet tables, and returns a DataFrame.
Jobs that write output use a new folder under ``spark.checkpoint.dir`` and log its path.
"""
