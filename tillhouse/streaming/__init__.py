"""Structured Streaming jobs that keep tables up to date as rows and files arrive.

Each function starts and returns a query. By default the query processes all available data and
stops; with a trigger interval in ``every`` (such as ``"5 minutes"``) it keeps running. Progress is
checkpointed in the store, so a restarted query resumes, and replaying a batch after a crash is idempotent.
"""
