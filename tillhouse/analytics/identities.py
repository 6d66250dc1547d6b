"""Identity resolution for customer accounts."""

from pyspark.sql import DataFrame

from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import aliased_exprs, project
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.scratch import ScratchSpace
from tillhouse.warehouse.dimensions import CUSTOMER


def identity_groups(customer_records: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Group customers linked, directly or transitively, by a shared card or a shared name and street.

    Each account is linked only to the lowest customer ID with the same match key, so a card shared
    by n accounts produces O(n) edges. Card numbers are compared but never written.
    """
    records = project(
        customer_records, "*", customer_id=CUSTOMER.number("user_id")
    ).filter("customer_id IS NOT NULL")
    match_key_expr = """CASE
        WHEN source = 'card' AND credit_card_number IS NOT NULL THEN array(string(credit_card_number))
        WHEN source = 'profile' AND trim(name) <> '' AND trim(street) <> ''
            THEN array(lower(trim(name)), lower(trim(street)))
    END"""
    match_keys = (
        project(records, high="customer_id", trait=match_key_expr)
        .filter("trait IS NOT NULL")
        .distinct()
    )
    edges = lookup_join(
        match_keys,
        match_keys.groupBy("trait").agg(*aliased_exprs(low="min(high)")),
        ["trait"],
    ).filter("high > low")
    roots = connected_components(edges.select("high", "low"), scratch).toDF(
        "customer_id", "root"
    )

    customers = (
        records.select("customer_id").distinct().join(roots, "customer_id", "left")
    )
    sizes = project(roots.groupBy("root").count(), group_id="root", others="count")
    grouped = lookup_join(
        project(customers, "customer_id", group_id="coalesce(root, customer_id)"),
        sizes,
        ["group_id"],
    )
    return project(
        grouped, "customer_id", "group_id", group_size="1 + coalesce(others, 0)"
    )
