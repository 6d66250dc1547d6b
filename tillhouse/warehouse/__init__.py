"""The star schema: six dimensions, the fact tables that reference them, and their load jobs."""
