"""The product cache and the message queue that feeds it."""
