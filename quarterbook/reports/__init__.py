"""Analytical reports on the serving tables, and audits of how each processing step affects the results."""
