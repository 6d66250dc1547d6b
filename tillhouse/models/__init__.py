"""Predictive models on warehouse data, fitted with Spark on the full training period."""
