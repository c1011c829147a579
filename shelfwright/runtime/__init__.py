"""Cluster runtime utilities for shared storage, partitioning and concurrent writes."""
