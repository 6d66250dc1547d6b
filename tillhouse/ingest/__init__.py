"""Ingest landed files into typed staging tables and log the outcome of each file."""
