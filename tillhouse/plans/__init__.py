"""End-to-end jobs for a scheduler to run. They orchestrate the loads, checks and reports."""
