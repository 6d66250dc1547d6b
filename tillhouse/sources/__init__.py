"""Data sources: staged tables, and department files in five formats."""
