"""Default business dates for the predefined queries. The underlying jobs take dates as arguments."""

from datetime import datetime

RUN_AT = datetime(2024, 11, 1)
AFTERNOON_RUN = datetime(2024, 11, 1, 15)
LAST_MONTH_START = datetime(2024, 10, 1)
YEAR_START = datetime(2024, 1, 1)
YEARLY_RUNS = (datetime(2023, 1, 1), YEAR_START, datetime(2025, 1, 1))
