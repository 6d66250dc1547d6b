"""Approximate aggregates, market basket analysis, and graph analytics on customers and merchants."""
