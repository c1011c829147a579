"""Flatten catalog attribute values into product records and run data quality checks."""
