"""On-hand stock and the reservation ledger."""
