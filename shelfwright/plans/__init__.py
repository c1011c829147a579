"""Batch jobs, organized by business domain.

Each module has transformations that take and return DataFrames, and jobs that take a SparkSession
and the directory of the input tables. Jobs that write output also take an `output_dir`.
"""
