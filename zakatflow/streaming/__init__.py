"""Continuous versions of intake, admission and the collection report."""
