"""Structured Streaming jobs.

These jobs never drop late data, so they can't use watermarks. State that must be retained
indefinitely lives in stored tables instead. Each micro-batch reads only the time range it affects
and writes only its changes. Every write carries a batch ID, so replays are idempotent.
"""
