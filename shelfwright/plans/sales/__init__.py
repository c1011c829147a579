"""Sales reports: revenue, baskets and buyers."""
