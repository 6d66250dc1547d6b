"""Labels and features for the delay and uptake models. Features use only data available at order time."""

from pyspark.sql import DataFrame

from tillhouse.functions.numbers import parse_discount_percent
from tillhouse.models.propensity import OutcomeSpec
from tillhouse.operators.frames import project
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.table import TableReader
from tillhouse.warehouse.campaigns import FACT_CAMPAIGN_PERFORMANCE
from tillhouse.warehouse.dimensions import CAMPAIGN, CUSTOMER
from tillhouse.warehouse.orders import FACT_ORDERS

DELAY = OutcomeSpec(
    "delayed",
    "merchant_id",
    ("no_promise", "month", "weekday"),
    ("lead", "bulk", "worth"),
)
UPTAKE = OutcomeSpec(
    "availed", "campaign_id", ("job_level", "no_discount", "month"), ("discount",)
)


def build_delay_examples(reader: TableReader) -> DataFrame:
    """Build labelled examples for :data:`DELAY`, one per order."""
    lead_days_expr = "datediff(estimated_arrival_date, order_date)"
    return project(
        reader.read(FACT_ORDERS),
        "order_id",
        "order_date",
        "merchant_id",
        delayed="delivery_status = 'Delayed'",
        no_promise=f"({lead_days_expr} >= 0) IS NOT TRUE",
        lead=f"log1p(greatest({lead_days_expr}, 0))",
        month="month(order_date)",
        weekday="weekday(order_date)",
        bulk="log1p(quantity)",
        worth="log1p(greatest(net_amount, 0))",
    )


def build_uptake_examples(reader: TableReader) -> DataFrame:
    """Build labelled examples for :data:`UPTAKE`, one per campaign offer with a match in the order fact."""
    offers = reader.read(FACT_CAMPAIGN_PERFORMANCE).selectExpr(
        "campaign_id", "order_id", "availed"
    )
    orders = reader.read(FACT_ORDERS).selectExpr(
        "order_id", "order_date", "customer_id"
    )
    campaigns = project(
        reader.read(CAMPAIGN.table).filter("is_current"),
        "campaign_id",
        percent=parse_discount_percent("discount"),
    )
    customers = (
        reader.read(CUSTOMER.table)
        .filter("is_current")
        .selectExpr("customer_id", "job_level")
    )

    enriched_offers = lookup_join(
        lookup_join(offers, orders, ["order_id"], "inner"), campaigns, ["campaign_id"]
    )
    return project(
        lookup_join(enriched_offers, customers, ["customer_id"], spread_by="order_id"),
        "* EXCEPT (customer_id, percent)",
        discount="double(percent) / 10",
        no_discount="percent IS NULL",
        month="month(order_date)",
    )
