"""Schemas for the thirteen department feeds and the eleven staged tables they populate."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """A department's source feed and its declared schema.

    The three customer feeds share one staged table and are distinguished by ``source``.
    """

    name: str
    department: str
    staged_table: str
    columns: Mapping[str, str]
    source: str | None = None


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


_ADDRESS_COLUMNS = _string_columns(
    "street", "state", "city", "country", "contact_number"
)

_PRODUCT_COLUMNS = _string_columns("product_id", "product_name", "product_type") | {
    "price": "decimal(10,2)"
}
_PROFILE_COLUMNS = {
    "user_id": "string",
    "registration_date": "timestamp_ntz",
} | _string_columns("name", "street", "state", "country")
_JOB_COLUMNS = _string_columns("user_id", "name", "job_title", "job_level")
_CARD_COLUMNS = _string_columns("user_id", "name") | {
    "credit_card_number": "bigint",
    "issuing_bank": "string",
}
_MERCHANT_COLUMNS = {
    "merchant_id": "string",
    "creation_date": "timestamp_ntz",
    "name": "string",
} | _ADDRESS_COLUMNS
_STAFF_COLUMNS = (
    _string_columns("staff_id", "name", "job_level")
    | _ADDRESS_COLUMNS
    | {"creation_date": "timestamp_ntz"}
)
_SELLER_COLUMNS = _string_columns("order_id", "merchant_id", "staff_id")
_CAMPAIGN_COLUMNS = _string_columns(
    "campaign_id", "campaign_name", "campaign_description", "discount"
)
_TRANSACTION_COLUMNS = _string_columns("order_id", "campaign_id") | {
    "transaction_date": "date",
    "estimated_arrival": "string",
    "availed": "int",
}
_ORDER_HEADER_COLUMNS = _string_columns("order_id", "user_id", "estimated_arrival") | {
    "transaction_date": "date"
}
_LINE_PRICE_COLUMNS = {
    "order_id": "string",
    "price": "decimal(10,2)",
    "quantity": "string",
}
_LINE_PRODUCT_COLUMNS = _string_columns("order_id", "product_name", "product_id")
_DELAY_COLUMNS = {"order_id": "string", "delay_in_days": "int"}

FEEDS = {
    feed.name: feed
    for feed in (
        Feed("product_list", "business", "products", _PRODUCT_COLUMNS),
        Feed(
            "user_data",
            "customer_management",
            "customer_records",
            _PROFILE_COLUMNS,
            source="profile",
        ),
        Feed(
            "user_job",
            "customer_management",
            "customer_records",
            _JOB_COLUMNS,
            source="job",
        ),
        Feed(
            "user_credit_card",
            "customer_management",
            "customer_records",
            _CARD_COLUMNS,
            source="card",
        ),
        Feed("merchant_data", "enterprise", "merchants", _MERCHANT_COLUMNS),
        Feed("staff_data", "enterprise", "staff", _STAFF_COLUMNS),
        Feed(
            "order_with_merchant_data",
            "enterprise",
            "enterprise_orders",
            _SELLER_COLUMNS,
        ),
        Feed("campaign_data", "marketing", "campaigns", _CAMPAIGN_COLUMNS),
        Feed(
            "transactional_campaign_data",
            "marketing",
            "campaign_transactions",
            _TRANSACTION_COLUMNS,
        ),
        Feed("order_data", "operations", "order_headers", _ORDER_HEADER_COLUMNS),
        Feed("line_item_data_prices", "operations", "line_prices", _LINE_PRICE_COLUMNS),
        Feed(
            "line_item_data_products",
            "operations",
            "line_products",
            _LINE_PRODUCT_COLUMNS,
        ),
        Feed("order_delays", "operations", "delivery_delays", _DELAY_COLUMNS),
    )
}

# Every staged row includes its row index in the source file and that file's load timestamp.
LOAD_COLUMNS = {"unnamed_0": "bigint", "loaded_at": "timestamp_ntz"}

ORDER_TABLES = {
    "order_headers": _ORDER_HEADER_COLUMNS | LOAD_COLUMNS,
    "line_prices": _LINE_PRICE_COLUMNS | LOAD_COLUMNS,
    "line_products": _LINE_PRODUCT_COLUMNS | LOAD_COLUMNS,
    "enterprise_orders": _SELLER_COLUMNS | LOAD_COLUMNS,
    "campaign_transactions": _TRANSACTION_COLUMNS | LOAD_COLUMNS,
    "delivery_delays": _DELAY_COLUMNS | LOAD_COLUMNS,
}
MASTER_TABLES = {
    "customer_records": _string_columns("user_id", "source", "name")
    | _PROFILE_COLUMNS
    | _JOB_COLUMNS
    | _CARD_COLUMNS
    | LOAD_COLUMNS,
    "products": _PRODUCT_COLUMNS | LOAD_COLUMNS,
    "merchants": _MERCHANT_COLUMNS | LOAD_COLUMNS,
    "staff": _STAFF_COLUMNS | LOAD_COLUMNS,
    "campaigns": _CAMPAIGN_COLUMNS | {"spend": "decimal(12,2)"} | LOAD_COLUMNS,
}
STAGED_TABLES = ORDER_TABLES | MASTER_TABLES
