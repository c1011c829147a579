"""Spark data jobs for the back office of an online shop."""
