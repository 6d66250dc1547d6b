"""A retail data warehouse on Spark that builds a star schema and reports from department files."""
