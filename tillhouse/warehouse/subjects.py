"""Staged tables required by each reporting subject area. Other tables do not need to exist."""

ORDER_VALUE_SOURCES = ("order_headers", "line_prices")
CUSTOMER_SALES_SOURCES = (*ORDER_VALUE_SOURCES, "customer_records")
CAMPAIGN_SALES_SOURCES = (*ORDER_VALUE_SOURCES, "campaign_transactions", "campaigns")
PRODUCT_SALES_SOURCES = (*ORDER_VALUE_SOURCES, "line_products", "products")
MERCHANT_SALES_SOURCES = (
    *CUSTOMER_SALES_SOURCES,
    "enterprise_orders",
    "merchants",
    "delivery_delays",
)
DELIVERY_SOURCES = ("order_headers", "enterprise_orders", "delivery_delays")
STAFF_DELIVERY_SOURCES = (*DELIVERY_SOURCES, "staff")
