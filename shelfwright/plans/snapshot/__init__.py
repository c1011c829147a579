"""A validated snapshot of the shop's tables for downstream jobs."""
