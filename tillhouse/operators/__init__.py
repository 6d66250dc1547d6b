"""Reusable DataFrame operators that stay correct and balanced under data skew."""
