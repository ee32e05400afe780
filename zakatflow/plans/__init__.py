"""Jobs over a ledger folder: each reads the tables it needs and returns its result."""
