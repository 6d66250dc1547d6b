"""Quality gate that records check results and fails the run on critical issues."""

import logging
from collections.abc import Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.frames import literal_frame, project
from tillhouse.quality.checks import CRITICAL, SEVERITIES, CheckResult, run_checks
from tillhouse.storage.store import TableStore
from tillhouse.storage.table import AUDIT, Table

log = logging.getLogger(__name__)

REPORT_FOLDER = f"{AUDIT}/quality_reports"

_RESULT_COLUMNS = dict.fromkeys(CheckResult._fields, "string") | {
    "affected_rows": "bigint"
}
QUALITY_ISSUES = Table(
    AUDIT,
    "data_quality_issues",
    _RESULT_COLUMNS | {"detected_at": "timestamp_ntz", "load_id": "string"},
    "load_id",
)

_ISSUE_TEMPLATES = {
    "exists": "{table_name} does not exist",
    "row_count": "{table_name} is empty",
    "nulls": "{table_name}.{column_name} is null in {affected_rows} rows",
    "duplicates": "{table_name}.{column_name} repeats in {affected_rows} surplus rows",
    "orphans": "{table_name}.{column_name} finds no dimension row in {affected_rows} rows",
    "rule": "{table_name}.{column_name} breaks its business rule in {affected_rows} rows",
}


class QualityGateError(Exception):
    """Raised when the warehouse has a critical issue. ``results`` holds the outcome of every check."""

    def __init__(self, results: Sequence[CheckResult]):
        super().__init__(
            "; ".join(map(_format_issue, _filter_issues(results, CRITICAL)))
        )
        self.results = list(results)


def enforce_quality(store: TableStore, run_at: datetime) -> list[CheckResult]:
    """Check the stored warehouse, write the issues and a report, then raise if any issue is critical."""
    results = run_checks(store, run_at)
    issues_df = results_to_frame(store.spark, results).filter("NOT passed")
    store.append(
        QUALITY_ISSUES, project(issues_df, "*", detected_at=timestamp_literal(run_at))
    )
    report = render_report(results, run_at)
    store.folder.create_text(
        f"{REPORT_FOLDER}/{run_at:%Y-%m-%d}-{uuid4().hex[:8]}.txt", report
    )
    log.info("%s", report)
    if _filter_issues(results, CRITICAL):
        raise QualityGateError(results)
    return results


def results_to_frame(spark: SparkSession, results: Sequence[CheckResult]) -> DataFrame:
    """Return one row per check, with a ``passed`` flag."""
    return project(
        literal_frame(spark, results, _RESULT_COLUMNS), "*", passed="affected_rows = 0"
    )


def summarize_by_severity(
    spark: SparkSession, results: Sequence[CheckResult]
) -> DataFrame:
    """Return issue and affected row counts per severity, with the overall gate status."""
    issues_by_severity = {
        severity: _filter_issues(results, severity) for severity in SEVERITIES
    }
    rows = [
        (
            severity,
            len(issues),
            sum(issue.affected_rows for issue in issues),
            not issues_by_severity[CRITICAL],
        )
        for severity, issues in issues_by_severity.items()
    ]
    schema = {
        "severity": "string",
        "issues": "bigint",
        "affected_rows": "bigint",
        "gate_passed": "boolean",
    }
    return literal_frame(spark, rows, schema)


def render_report(results: Sequence[CheckResult], run_at: datetime) -> str:
    """Render the issues as a plain-text report, most severe first."""
    passed_count = sum(result.affected_rows == 0 for result in results)
    lines = [
        f"Warehouse quality on {run_at:%Y-%m-%d}: {passed_count} of {len(results)} checks passed."
    ]
    for severity in SEVERITIES:
        if issues := _filter_issues(results, severity):
            lines += [
                "",
                f"{severity}:",
                *(f"- {_format_issue(issue)}" for issue in issues),
            ]
    return "\n".join(lines) + "\n"


def _filter_issues(results: Sequence[CheckResult], severity: str) -> list[CheckResult]:
    return [
        result
        for result in results
        if result.severity == severity and result.affected_rows
    ]


def _format_issue(issue: CheckResult) -> str:
    return _ISSUE_TEMPLATES[issue.check_type].format(**issue._asdict())
