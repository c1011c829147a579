"""Reusable DataFrame operators that tolerate key skew."""
