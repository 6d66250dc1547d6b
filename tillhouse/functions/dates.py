"""Dates, date keys and the warehouse calendar. Nothing here depends on the session time zone."""

from dataclasses import dataclass
from datetime import date, datetime

ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
NO_MONTH = 0


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range covered by the date dimension."""

    first_day: date
    last_day: date

    def covers(self, date_expr: str) -> str:
        return f"({date_expr} >= {date_literal(self.first_day)} AND {date_expr} <= {date_literal(self.last_day)})"

    def known(self, date_expr: str) -> str:
        """Return the date if it is within the calendar range, otherwise null."""
        return f"if({self.covers(date_expr)}, {date_expr}, NULL)"


DEFAULT_CALENDAR = Calendar(date(2020, 1, 1), date(2025, 12, 31))


def date_literal(value: date | datetime) -> str:
    """Format the value as a SQL ``DATE`` literal."""
    return f"DATE '{value.isoformat()[:10]}'"


def timestamp_literal(value: date | datetime) -> str:
    """Format the value as a SQL ``TIMESTAMP_NTZ`` literal, treating a date as midnight."""
    return f"TIMESTAMP_NTZ '{value.isoformat()}'"


def date_key(date_expr: str) -> str:
    """Convert a date to an integer key in yyyymmdd format."""
    return f"(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}))"


def month_key(date_expr: str) -> str:
    """Return the yyyymm partition key used by large tables, or ``NO_MONTH`` for a null date."""
    return f"coalesce(year({date_expr}) * 100 + month({date_expr}), {NO_MONTH})"


def parse_iso_date(text: str) -> str:
    """Parse a string that is exactly a valid YYYY-MM-DD date, returning null otherwise."""
    return rf"try_cast(if({text} RLIKE r'\A{ISO_DATE}\z', {text}, NULL) AS date)"


def parse_arrival_date(text: str, order_date: str) -> str:
    """Parse a promised arrival date, given as an offset from the order date (``6days``) or an ISO date."""
    # Seven digits reach past year 9999 from any date and cannot overflow the addition.
    offset_days = (
        rf"int(get(regexp_extract_all({text}, r'\A0*([0-9]{{1,7}})days\z', 1), 0))"
    )
    return f"coalesce(date_add({order_date}, {offset_days}), {parse_iso_date(text)})"
