"""DataFrame utilities that keep tasks balanced under data skew.

They contain no ledger-specific logic, never drop or sample rows, and never collect an unbounded group in one place.
"""
