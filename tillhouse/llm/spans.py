"""Word spans within a document, as zero-based, half-open ranges ``[first, end)``."""

from pyspark.sql import DataFrame

from tillhouse.operators.frames import with_sql_columns, aliased_exprs


def merged_spans(spans: DataFrame, **aggregates: str) -> DataFrame:
    """Merge overlapping or adjacent spans per ``key``, computing any extra SQL aggregates for each merged span."""
    window = "PARTITION BY key ORDER BY first, end"
    previous_max_end = (
        f"max(end) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    flagged = with_sql_columns(spans, after_gap=f"first > {previous_max_end}")
    numbered = with_sql_columns(flagged, run=f"count_if(after_gap) OVER ({window})")
    return (
        numbered.groupBy("key", "run")
        .agg(*aliased_exprs(first="min(first)", end="max(end)", **aggregates))
        .drop("run")
    )
