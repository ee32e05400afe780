"""Typed scans, writes and exports of ledger tables."""
