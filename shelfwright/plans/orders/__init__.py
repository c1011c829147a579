"""Orders: documents, lookups and audits."""
