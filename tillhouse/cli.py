"""Command-line interface with one command per job, for scheduled or manual runs."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar
from tillhouse.ingest import reports
from tillhouse.ingest.load import LOAD_LOG, discard_run, ingest_files, with_ingested
from tillhouse.ingest.profile import FILE_PROFILES, profile_files
from tillhouse.marts import daily, people, products, reporting, roas
from tillhouse.operators.frames import empty_frame
from tillhouse.plans import publishing
from tillhouse.plans.daily_run import RUN_METRICS, load_day
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.star_build import build_star, create_tables, list_star_objects
from tillhouse.quality.gate import (
    QualityGateError,
    enforce_quality,
    summarize_by_severity,
)
from tillhouse.quality.metrics import compute_table_sizes
from tillhouse.quality.staging_checks import StagingError, require_readiness
from tillhouse.session import session_builder
from tillhouse.sources import landing
from tillhouse.sources.staging import Staging
from tillhouse.storage.retention import GRACE_PERIOD, run_retention
from tillhouse.storage.store import TableStore
from tillhouse.warehouse import dimensions, order_loads, orders
from tillhouse.warehouse.campaigns import get_latest_campaign_spend

log = logging.getLogger(__name__)

VIEWS = {
    view.name: view
    for view in (
        *reporting.REPORTING_VIEWS,
        *roas.ROAS_VIEWS,
        *roas.TIME_SERIES_VIEWS,
        roas.CAMPAIGN_DISCOUNT_COST,
        products.PRODUCT_TYPE_MONTHLY_SALES,
        people.STAFF_DELIVERY_PERFORMANCE,
        people.CUSTOMER_COHORT_RETENTION,
    )
}
ORDER_LOADS = {
    "upsert": order_loads.upsert_orders,
    "changed-only": order_loads.upsert_changed_orders,
    "full-reload": partial(order_loads.reload_orders, rules=orders.FULL_RELOAD_RULES),
    "valid-lines": partial(order_loads.reload_orders, rules=orders.VALID_LINES_RULES),
}


@dataclass(frozen=True)
class JobContext:
    """The parsed options, table store and input data for a command."""

    options: argparse.Namespace
    store: TableStore

    @property
    def run_at(self) -> datetime:
        return datetime.combine(self.options.run_date, time.min)

    @property
    def calendar(self) -> Calendar:
        return (
            Calendar(*self.options.calendar)
            if self.options.calendar
            else DEFAULT_CALENDAR
        )

    @property
    def history(self) -> Staging:
        spark = self.store.spark
        source = self.options.source
        return (
            Staging.from_folder(spark, source) if source else Staging.from_frames(spark)
        )

    @property
    def staging(self) -> Staging:
        return with_ingested(self.history, self.store)

    @property
    def files(self) -> DataFrame | landing.LandingFolder:
        spark, options = self.store.spark, self.options
        if options.landing:
            return landing.LandingFolder(spark, options.landing)
        if options.source:
            return landing.read_landed_table(spark, options.source)
        return empty_frame(spark, landing.LANDED_COLUMNS)

    def read_list(self, path: str, schema: str) -> DataFrame:
        """Read a manually maintained CSV file with a header. A malformed row fails the command."""
        return self.store.spark.read.csv(
            path, schema, header=True, escape='"', mode="FAILFAST"
        )


def _setup(job: JobContext) -> DataFrame:
    """create all layers and tables that are absent, and register them"""
    create_tables(job.store)
    return list_star_objects(job.store)


def _daily(job: JobContext) -> DataFrame:
    """ingest, load dimensions and orders, check quality and record metrics"""
    load_day(job.history, job.files, job.store, job.run_at, job.calendar)
    return job.store.read(RUN_METRICS, [f"{job.run_at:%Y-%m-%d}"])


def _ingest(job: JobContext) -> DataFrame:
    """load new landed files into staging"""
    run_id = job.options.run_id or f"{datetime.now():%Y-%m-%d_%H%M%S}"
    ingest_files(job.files, job.store, run_id)
    summary = reports.delivery_summary(job.store.read(LOAD_LOG, [run_id]))
    reports.warn_of_failures(summary)
    return summary


def _discard(job: JobContext) -> DataFrame:
    """take the run named by --run-id out of staging"""
    discard_run(job.store, job.options.run_id, "discarded by hand")
    return reports.feed_status(job.store)


def _profile(job: JobContext) -> DataFrame:
    """profile the landed files without loading them"""
    profile_files(job.files, job.store)
    return job.store.read(FILE_PROFILES)


def _dimensions(job: JobContext) -> DataFrame:
    """validate staging and load the six dimensions"""
    require_readiness(job.staging)
    dimensions.load_dimensions(job.staging, job.store, job.run_at, job.calendar)
    dimensions.verify_and_analyze(job.store)
    dimensions.check_calendar_coverage(job.staging, job.store)
    return dimensions.build_dimension_report(job.store)


def _orders(job: JobContext) -> DataFrame:
    """validate staging and load the order fact in the way that --mode names"""
    require_readiness(job.staging)
    ORDER_LOADS[job.options.mode](
        job.staging, job.store, job.run_at, calendar=job.calendar
    )
    return order_loads.build_load_report(job.store.read(orders.FACT_ORDERS))


def _build(job: JobContext) -> DataFrame:
    """validate staging and build the whole star schema"""
    require_readiness(job.staging)
    build_star(job.staging, job.store, job.run_at, job.calendar)
    return list_star_objects(job.store)


def _quality(job: JobContext) -> DataFrame:
    """run the quality gate on the stored warehouse"""
    return summarize_by_severity(
        job.store.spark, enforce_quality(job.store, job.run_at)
    )


def _publish(job: JobContext) -> DataFrame:
    """register the reporting views and refresh the daily sales, with --full every month of them"""
    if job.options.full:
        daily.refresh_daily_sales(job.store, in_full=True)
    publishing.publish_presentation(job.store)
    return publishing.compute_control_totals(job.store)


def _roas(job: JobContext) -> DataFrame:
    """add campaign costs and register all return-on-ad-spend views"""
    path = job.options.cost_list
    costs = (
        job.read_list(path, "campaign_name string, spend decimal(12,2)")
        if path
        else get_latest_campaign_spend(job.staging)
    )
    coverage = publishing.publish_roas(costs, job.store, job.run_at)
    publishing.publish_time_series(job.store)
    return coverage


def _holidays(job: JobContext) -> DataFrame:
    """make the days in --holiday-list the calendar's holidays, and refresh the daily sales"""
    dimensions.mark_holidays(
        job.store,
        job.read_list(job.options.holiday_list, "year int, month int, day int"),
    )
    daily.refresh_daily_sales(job.store)
    return (
        job.store.read(dimensions.DIM_DATE)
        .filter("is_holiday")
        .select("full_date", "day_name")
        .orderBy("full_date")
    )


def _erase(job: JobContext) -> DataFrame:
    """erase the personal data of the customers in --requests, and list the old files that hold it"""
    return erase_customers(
        job.store, job.read_list(job.options.requests, "customer_id bigint"), job.run_at
    )


def _retention(job: JobContext) -> DataFrame:
    """list the folders that have been out of use for more than --grace-days"""
    return run_retention(job.store, job.run_at, timedelta(job.options.grace_days))


def _report(job: JobContext) -> DataFrame:
    """show the top of the report that --view names"""
    return VIEWS[job.options.view].first_rows(job.store, job.options.rows)


def _sizes(job: JobContext) -> DataFrame:
    """show the size of every staged and warehouse table"""
    return compute_table_sizes(job.staging, job.store).orderBy("layer", "size_rank")


COMMANDS: dict[str, Callable[[JobContext], DataFrame]] = {
    "setup": _setup,
    "daily": _daily,
    "ingest": _ingest,
    "discard": _discard,
    "profile": _profile,
    "dimensions": _dimensions,
    "orders": _orders,
    "build": _build,
    "quality": _quality,
    "publish": _publish,
    "roas": _roas,
    "holidays": _holidays,
    "erase": _erase,
    "retention": _retention,
    "report": _report,
    "sizes": _sizes,
}
_REQUIRED_OPTIONS = {
    "discard": "run_id",
    "holidays": "holiday_list",
    "erase": "requests",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print the first rows of its report. Return 1 if validation or the quality gate fails."""
    options = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = session_builder(f"tillhouse {options.command}").getOrCreate()
    store = TableStore(spark, options.warehouse, options.catalog)
    try:
        COMMANDS[options.command](JobContext(options, store)).show(
            options.rows, truncate=60
        )
    except (StagingError, QualityGateError) as exc:
        log.error("Stopped: %s", exc)
        return 1
    return 0


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    command_help = "\n".join(
        f"  {name:12}{command.__doc__}" for name, command in COMMANDS.items()
    )
    parser = argparse.ArgumentParser(
        prog="tillhouse",
        epilog=f"commands:\n{command_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("command", choices=COMMANDS, metavar="command")
    parser.add_argument(
        "--warehouse", required=True, help="folder that holds all tables"
    )
    parser.add_argument(
        "--source",
        help="folder with the eleven staged tables and landed_files, as Parquet",
    )
    parser.add_argument(
        "--landing", help="folder of department files, to use instead of landed_files"
    )
    parser.add_argument(
        "--catalog",
        default="retail",
        help="prefix of the catalog schemas (default: retail)",
    )
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    parser.add_argument(
        "--calendar",
        type=date.fromisoformat,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="default: 2020-2025",
    )
    parser.add_argument("--run-id", help="for ingest and discard")
    parser.add_argument(
        "--view",
        choices=VIEWS,
        default="dashboard_summary",
        metavar="NAME",
        help="for report: %(choices)s",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print (default: 20)"
    )
    parser.add_argument(
        "--mode", choices=ORDER_LOADS, default="upsert", help="for orders"
    )
    parser.add_argument(
        "--cost-list",
        help="for roas: CSV of campaign_name and spend, to use instead of the staged spend",
    )
    parser.add_argument("--full", action="store_true", help="for publish")
    parser.add_argument(
        "--holiday-list",
        help="for holidays: CSV of year, month and day; no year means every year",
    )
    parser.add_argument("--requests", help="for erase: CSV of customer_id")
    parser.add_argument(
        "--grace-days",
        type=int,
        default=GRACE_PERIOD.days,
        help="for retention (default: %(default)s)",
    )
    options = parser.parse_args(argv)
    if (required_option := _REQUIRED_OPTIONS.get(options.command)) and not getattr(
        options, required_option
    ):
        parser.error(f"{options.command} needs --{required_option.replace('_', '-')}")
    return options
