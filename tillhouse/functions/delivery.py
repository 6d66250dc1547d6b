"""Delivery measures derived from a reported delay in days. A null delay is treated as zero."""

BASE_PROCESSING_HOURS = 24


def delivery_status(delay: str) -> str:
    """Return ``Delivered`` for a zero or null delay, ``Delayed`` if positive, and ``Unknown`` if negative."""
    return f"CASE WHEN {delay} > 0 THEN 'Delayed' WHEN {delay} < 0 THEN 'Unknown' ELSE 'Delivered' END"


def processing_hours(delay: str) -> str:
    return f"({BASE_PROCESSING_HOURS} + 24L * coalesce({delay}, 0))"


def is_on_time(delay: str) -> str:
    return f"(coalesce({delay}, 0) = 0)"
