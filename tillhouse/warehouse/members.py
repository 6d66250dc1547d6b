"""Build the expected contents of each dimension from staging, with one row per member.

Leading zeros mean that several raw IDs can parse to the same natural ID. Each function picks one raw ID
deterministically and takes its latest record, so neither duplicates nor row order affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import Calendar, date_key, date_literal
from tillhouse.functions.ids import extract_embedded_id, parse_strict_id
from tillhouse.operators.frames import with_sql_columns, aliased_exprs, project
from tillhouse.operators.history import build_version_history
from tillhouse.operators.latest import (
    first_rows,
    get_latest_rows,
    arrival_ordered_struct,
)
from tillhouse.sources.staging import Staging

PRODUCT_ATTRIBUTES = ("product_name", "product_type", "price")


def build_date_dimension(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Return one row per day. Weeks are ISO weeks, Sunday is day 0, and ``is_holiday`` is always false."""
    date_range_expr = f"sequence({date_literal(calendar.first_day)}, {date_literal(calendar.last_day)})"
    return spark.sql(f"SELECT explode({date_range_expr}) AS full_date").selectExpr(
        f"{date_key('full_date')} AS date_key",
        "full_date",
        "year(full_date) AS year",
        "quarter(full_date) AS quarter",
        "month(full_date) AS month",
        "date_format(full_date, 'MMMM') AS month_name",
        "weekofyear(full_date) AS week",
        "day(full_date) AS day",
        "dayofweek(full_date) - 1 AS day_of_week",
        "date_format(full_date, 'EEEE') AS day_name",
        "weekday(full_date) >= 5 AS is_weekend",
        "false AS is_holiday",
    )


def customers(staging: Staging) -> DataFrame:
    """Merge profile, job and card records per customer. One source is enough, and card numbers are never read.

    A raw ID with a profile record takes priority, then one with a job record. The name comes from
    the profile, falling back to the card and then the job.
    """
    records = staging["customer_records"].filter("source IN ('profile', 'job', 'card')")
    fields_by_source = {
        "profile": ["name"],
        "job": ["name", "job_title", "job_level"],
        "card": ["name"],
    }
    latest_exprs = {
        source: f"max(if(source = '{source}', {arrival_ordered_struct(records, fields)}, NULL))"
        for source, fields in fields_by_source.items()
    }
    candidates = project(
        records.groupBy("user_id").agg(*aliased_exprs(**latest_exprs)),
        "user_id",
        customer_id=parse_strict_id("user_id", "USER"),
        preference="CASE WHEN profile IS NOT NULL THEN 0 WHEN job IS NOT NULL THEN 1 ELSE 2 END",
        name="coalesce(profile.name, card.name, job.name)",
        job_title="coalesce(job.job_title, '')",
        job_level="coalesce(job.job_level, '')",
    )
    valid_candidates = candidates.filter("customer_id IS NOT NULL")
    return first_rows(
        valid_candidates,
        ["customer_id"],
        ["preference", "user_id"],
        fields_by_source["job"],
    )


def products(staging: Staging) -> DataFrame:
    """Return one row per product in the catalogue."""
    return _deduplicate_by_natural_id(
        staging["products"], "product_id", "PRODUCT", PRODUCT_ATTRIBUTES
    )


def build_product_versions(staging: Staging) -> DataFrame:
    """Build each product's version history by load date, combining raw IDs that parse to the same natural ID."""
    records = with_sql_columns(
        staging["products"],
        product_id=parse_strict_id("product_id", "PRODUCT"),
        effective_date="date(loaded_at)",
    )
    latest_per_day = get_latest_rows(
        records.filter("product_id IS NOT NULL"),
        ["product_id", "effective_date"],
        PRODUCT_ATTRIBUTES,
    )
    return build_version_history(latest_per_day, "product_id", PRODUCT_ATTRIBUTES)


def staff(staging: Staging) -> DataFrame:
    """Return one row per staff member, whether or not they handled an order."""
    records = staging["staff"].withColumnsRenamed(
        {"name": "staff_name", "job_level": "role"}
    )
    return _deduplicate_by_natural_id(
        records, "staff_id", "STAFF", ["staff_name", "role"]
    )


def merchants(staging: Staging) -> DataFrame:
    """Return the merchants referenced by orders, with a placeholder name where the record is missing."""
    id_expr = parse_strict_id("merchant_id", "MERCHANT")
    referenced = _get_referenced_members(
        staging["enterprise_orders"],
        staging["merchants"],
        "merchant_id",
        id_expr,
        ["name"],
    )
    return project(
        referenced, "merchant_id", merchant_name="coalesce(name, 'Unknown Merchant')"
    )


def campaigns(staging: Staging) -> DataFrame:
    """Return the campaigns referenced by transactions, with a placeholder name where the record is missing."""
    attributes = ["campaign_name", "campaign_description", "discount"]
    id_expr = extract_embedded_id("campaign_id")
    referenced = _get_referenced_members(
        staging["campaign_transactions"],
        staging["campaigns"],
        "campaign_id",
        id_expr,
        attributes,
    )
    return with_sql_columns(
        referenced,
        campaign_name="coalesce(campaign_name, 'Unknown Campaign')",
        campaign_type="'Marketing'",
    )


def _deduplicate_by_natural_id(
    records: DataFrame, id_column: str, prefix: str, attributes: Sequence[str]
) -> DataFrame:
    latest_records = get_latest_rows(records, [id_column], attributes)
    candidates = project(
        latest_records,
        *attributes,
        spelling=id_column,
        **{id_column: parse_strict_id(id_column, prefix)},
    )
    return first_rows(
        candidates.filter(f"{id_column} IS NOT NULL"),
        [id_column],
        ["spelling"],
        attributes,
    )


def _get_referenced_members(
    references: DataFrame,
    records: DataFrame,
    id_column: str,
    id_expr: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Return each natural ID in ``references`` with the latest record, if any, for its smallest referenced raw ID."""
    # Wrapping the ID parsing in a generator stops Spark from pushing the regex below the distinct onto the large feed.
    exploded_id_expr = f"explode(array({id_expr})) AS {id_column}"
    parsed_ids = project(
        references.select(id_column).distinct(), exploded_id_expr, spelling=id_column
    )
    referenced_ids = (
        parsed_ids.filter(f"{id_column} IS NOT NULL")
        .groupBy(id_column)
        .agg(*aliased_exprs(spelling="min(spelling)"))
    )
    latest_records = get_latest_rows(
        records, [id_column], attributes
    ).withColumnRenamed(id_column, "spelling")
    return referenced_ids.join(latest_records, "spelling", "left").drop("spelling")
