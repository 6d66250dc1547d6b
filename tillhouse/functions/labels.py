"""SQL expressions for bucketing values into labels by threshold."""

from collections.abc import Mapping


def label_by_thresholds(
    comparison: str, thresholds: Mapping[str, int], default_label: str
) -> str:
    """Build a CASE expression returning the label of the first threshold that satisfies ``comparison``.

    ``comparison`` is a partial predicate such as ``roas >=``. Nulls match no threshold and get ``default_label``.
    """
    when_clauses = " ".join(
        f"WHEN {comparison} {threshold} THEN '{label}'"
        for label, threshold in thresholds.items()
    )
    return f"CASE {when_clauses} ELSE '{default_label}' END"
