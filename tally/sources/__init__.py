"""Readers for ledger tables and the change feed."""
