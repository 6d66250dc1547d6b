"""SQL expressions for parsing numbers from free text and dividing with exact rounding."""

MONEY = "decimal(38,2)"


def parse_quantity(text: str) -> str:
    """Parse a quantity such as ``4pcs``; null if there are no digits or the value overflows an int."""
    return f"try_cast(nullif(regexp_replace({text}, '[^0-9]+', ''), '') AS int)"


def parse_discount_percent(text: str) -> str:
    """Extract the first number from a discount such as ``7.5pct``; null if there is none or it exceeds 100."""
    number = rf"regexp_extract({text}, r'[0-9]+(?:\.[0-9]+)?', 0)"
    # Validate the range before casting, because rounding first would let 100.001 through.
    valid_percent_pattern = r"\A0*(?:[0-9][0-9]?(?:\.[0-9]+)?|100(?:\.0+)?)\z"
    return f"try_cast(if({number} RLIKE r'{valid_percent_pattern}', {number}, NULL) AS decimal(5,2))"


def ratio(dividend: str, divisor: str, scale: int = 2, precision: int = 38) -> str:
    """Divide amounts or counts exactly, rounding half away from zero; null if the divisor is 0.

    Spark rounds a wide decimal quotient to six places, and double rounding can be off by one in
    the last digit. Subtracting the remainder first truncates the quotient to ``scale + 1``
    decimal places, so it is rounded only once.
    """
    scale_factor = 10 ** (scale + 1)
    scaled = f"(CAST({dividend} AS {MONEY}) * {scale_factor})"
    truncated = f"try_divide({scaled} - try_mod({scaled}, {divisor}), {divisor}) / {scale_factor}"
    return f"CAST({truncated} AS decimal({precision},{scale}))"


def percent(part: str, total: str, scale: int = 2, precision: int = 5) -> str:
    """Compute ``part`` as an exactly rounded percentage of ``total``; null if ``total`` is 0."""
    return ratio(f"100 * ({part})", total, scale, precision)


def mean_of_cents(total_cents: str, count: str, times: str = "1") -> str:
    """Compute ``times * total_cents / count`` as a currency amount, rounded like :func:`ratio`.

    This runs once per order, so it uses 64-bit integer arithmetic and falls back to the much
    slower decimal division only when the product overflows.
    """
    half_cents = f"(try_multiply({total_cents}, 2 * {times}) DIV nullif({count}, 0))"
    fast_path = f"CAST(({half_cents} - {half_cents} DIV 2) * 0.01 AS {MONEY})"
    return f"coalesce({fast_path}, {ratio(f'0.01 * {total_cents} * {times}', count)})"
