"""Table-level operators: each takes a Ledger (and parameters) and returns DataFrames."""
