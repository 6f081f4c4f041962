"""Receivables, stock valuation and ledger checks."""
