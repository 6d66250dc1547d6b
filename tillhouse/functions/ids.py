"""Parse ID strings such as ``USER00417`` into the numeric IDs used by the dimensions.

Only ASCII digits are matched and whitespace is not trimmed. Values that overflow a bigint become null.
"""


def is_well_formed(text: str, prefix: str) -> str:
    """Check whether the string consists only of the prefix followed by digits."""
    return f"({text} RLIKE r'{_full_match_pattern(prefix)}')"


def parse_strict_id(text: str, prefix: str) -> str:
    """Return the numeric part of a well-formed ID, otherwise null."""
    return _extract_number(text, _full_match_pattern(prefix))


def extract_embedded_id(text: str, prefix: str = "") -> str:
    """Extract the first digit sequence that directly follows the prefix, anywhere in the string."""
    return _extract_number(text, f"{prefix}([0-9]+)")


def _full_match_pattern(prefix: str) -> str:
    # Java's $ would also match before a trailing newline.
    return rf"\A{prefix}([0-9]+)\z"


def _extract_number(text: str, pattern: str) -> str:
    # Avoid regexp_extract: it returns '' on no match, and each failed cast incurs exception overhead.
    return f"try_cast(get(regexp_extract_all({text}, r'{pattern}', 1), 0) AS bigint)"
