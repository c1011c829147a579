"""Data sources and sinks used by the jobs."""
