"""Tests for how warehouse loads update stored tables across multiple runs."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.helpers import assert_same_rows, counted_work, make_staging, collect_tuples
from tillhouse.functions.dates import Calendar
from tillhouse.marts.daily import DAILY_SALES, refresh_daily_sales
from tillhouse.operators.frames import literal_frame, with_sql_columns
from tillhouse.sources.staging import Staging
from tillhouse.warehouse import campaigns, dimensions, order_loads
from tillhouse.warehouse.dimensions import (
    CAMPAIGN,
    CUSTOMER,
    DIM_DATE,
    DIMENSIONS,
    load_dimension,
    load_dimensions,
)
from tillhouse.warehouse.key_map import CUSTOMER_KEYS, extend_customer_keys
from tillhouse.warehouse.orders import (
    FACT_ORDERS,
    FULL_RELOAD_RULES,
    compute_line_totals,
)

JANUARY = datetime(2024, 1, 1)
JUNE = datetime(2024, 6, 1)


def make_job_row(customer_id, job_level):
    return {"user_id": f"USER{customer_id}", "source": "job", "job_level": job_level}


def make_order_header(order_id, transaction_date, **overrides):
    return {"order_id": order_id, "transaction_date": transaction_date, **overrides}


def test_surrogate_keys_are_stable_across_runs_and_match_facts(
    spark, store, edge_folder
):
    def get_key_pairs(dimension):
        return set(
            collect_tuples(store.read(dimension.table), dimension.id, dimension.key)
        )

    staging = Staging.from_folder(spark, edge_folder)
    load_dimensions(staging.loaded_before(date(2021, 1, 1)), store, JANUARY)
    initial_key_sets = [get_key_pairs(dimension) for dimension in DIMENSIONS]
    load_dimensions(staging, store, JUNE)
    order_loads.upsert_orders(staging, store, JUNE)
    for dimension, initial_keys in zip(DIMENSIONS, initial_key_sets, strict=True):
        assert initial_keys < get_key_pairs(dimension)
        assert (
            len({key for _, key in get_key_pairs(dimension)})
            == store.read(dimension.table).count()
        )
        assert set(
            collect_tuples(store.read(FACT_ORDERS), dimension.id, dimension.key)
        ) <= get_key_pairs(dimension) | {(None, None)}


def test_scd2_keeps_history_and_facts_reference_current_version(spark, store):
    for year, level in (
        (2021, "junior"),
        (2022, "senior"),
        (2023, "junior"),
        (2023, "junior"),
    ):
        staging = make_staging(
            spark, customer_records=[make_job_row(1, level), make_job_row(2, "steady")]
        )
        load_dimension(
            CUSTOMER, staging, store, datetime(year, 1, 1), keep_history=True
        )
    versions = sorted(
        collect_tuples(
            store.read(CUSTOMER.table),
            "customer_id",
            "effective_date",
            "end_date",
            "customer_key",
        )
    )
    assert [
        (customer_id, start.year, end.year) for customer_id, start, end, _ in versions
    ] == [
        (1, 2021, 2022),
        (1, 2022, 2023),
        (1, 2023, 9999),
        (2, 2021, 9999),
    ]
    order_loads.upsert_orders(
        make_staging(
            spark,
            order_headers=[make_order_header("a", date(2021, 5, 5), user_id="USER1")],
        ),
        store,
        JUNE,
    )
    assert collect_tuples(store.read(FACT_ORDERS), "customer_key") == [versions[2][3:]]


def test_scd1_scans_dimension_once_for_max_key_and_once_to_merge(spark, store):
    customers = [make_job_row(customer_id, "junior") for customer_id in range(500)]
    load_dimension(
        CUSTOMER, make_staging(spark, customer_records=customers), store, JANUARY
    )
    updates = make_staging(
        spark, customer_records=[make_job_row(1, "senior"), make_job_row(999, "senior")]
    )
    with counted_work(spark) as metrics:
        load_dimension(CUSTOMER, updates, store, JUNE)
    assert metrics["read"] < 2.1 * len(customers)
    assert_same_rows(
        collect_tuples(
            store.read(CUSTOMER.table).filter("job_level = 'senior'"), "customer_id"
        ),
        [(1,), (999,)],
    )


def test_scd1_updates_only_current_rows_of_staged_members(spark, store):
    table = CUSTOMER.table.with_columns({"tier": "string"}, {"tier": "'basic'"})
    columns = {
        "customer_key": "bigint",
        "customer_id": "bigint",
        "is_current": "boolean",
        "tier": "string",
    }
    # Simulate corrupt data: a null ID, a null flag, a member with no current row, and one with two.
    unchanged_rows = [
        (1, None, True, None),
        (2, 1, None, None),
        (3, 2, False, "gold"),
        (4, 3, True, "gold"),
    ]
    duplicate_rows = [(5, 4, True, "gold"), (6, 4, True, None)]
    seed_df = with_sql_columns(
        literal_frame(spark, unchanged_rows + duplicate_rows, columns),
        **dict.fromkeys(CUSTOMER.attributes, "'old'"),
    )
    store.replace(table, dimensions.as_new_rows(seed_df, table, JANUARY))

    for records in (
        [
            make_job_row(1, "a"),
            make_job_row(2, "b"),
            make_job_row(4, None),
            make_job_row(5, "c"),
            make_job_row(5, "c"),
            {"source": "job"},
        ],
        [],
    ):
        load_dimension(
            CUSTOMER, make_staging(spark, customer_records=records), store, JUNE
        )
    metadata_columns = ("effective_date", *dimensions.AUDIT_COLUMNS)
    actual = sorted(
        collect_tuples(
            store.read(table), *columns, "name", "job_level", *metadata_columns
        )
    )
    assert actual[:4] == [
        (*row, "old", "old", JANUARY.date(), JANUARY, JANUARY) for row in unchanged_rows
    ]
    assert actual[4:6] == [
        (*row, None, "", JANUARY.date(), JANUARY, JUNE) for row in duplicate_rows
    ]
    expected_inserts = [
        (customer_id, True, "basic", None, level, JUNE.date(), JUNE, JUNE)
        for customer_id, level in zip((1, 2, 5), "abc")
    ]
    assert_same_rows([row[1:] for row in actual[6:]], expected_inserts)
    assert len({key for key, *_ in actual}) == len(actual)


def test_duplicate_current_rows_raise_error(spark, store):
    load_dimension(
        CUSTOMER,
        make_staging(spark, customer_records=[make_job_row(1, "x")]),
        store,
        JUNE,
    )
    store.replace(
        CUSTOMER.table, store.read(CUSTOMER.table).unionAll(store.read(CUSTOMER.table))
    )
    with pytest.raises(dimensions.DuplicateMemberError, match="dim_customer"):
        dimensions.require_one_current_row(store)


def test_extending_the_calendar_keeps_marked_holidays(store):
    dimensions.load_calendar(
        store, JANUARY, Calendar(date(2021, 1, 1), date(2021, 1, 2))
    )
    store.replace(
        DIM_DATE, with_sql_columns(store.read(DIM_DATE), is_holiday="day = 1")
    )
    dimensions.load_calendar(store, JUNE, Calendar(date(2021, 1, 1), date(2021, 1, 4)))
    assert sorted(
        collect_tuples(
            store.read(DIM_DATE),
            "date_key",
            "week",
            "day_of_week",
            "is_weekend",
            "is_holiday",
        )
    ) == [
        (20210101, 53, 5, False, True),
        (20210102, 53, 6, True, False),
        (20210103, 53, 0, True, False),
        (20210104, 1, 1, False, False),
    ]


def test_dense_key_assignment_is_idempotent(spark, store):
    for batch, customer_ids in enumerate([(30, 20), (20, 5), (5, 30)], start=1):
        extend_customer_keys(
            make_staging(
                spark,
                customer_records=[
                    make_job_row(customer_id, "") for customer_id in customer_ids
                ],
            ),
            store,
            batch,
        )
    assert dict(
        collect_tuples(store.read(CUSTOMER_KEYS), "customer_id", "customer_key")
    ) == {20: 1, 30: 2, 5: 3}
    assert store.version(CUSTOMER_KEYS).number == 2


def test_costs_persist_across_loads_and_new_campaigns_get_defaults(spark, store):
    def load_campaigns(*campaign_ids):
        load_dimension(
            CAMPAIGN,
            make_staging(
                spark, campaign_transactions=[{"campaign_id": n} for n in campaign_ids]
            ),
            store,
            JUNE,
        )

    load_campaigns("1")
    assert "campaign_cost" not in store.read(CAMPAIGN.table).columns
    campaigns.apply_costs(
        campaigns.get_latest_campaign_spend(make_staging(spark)), store, JUNE
    )
    load_campaigns("1", "2")
    costs = collect_tuples(
        store.read(CAMPAIGN.table),
        "campaign_id",
        "campaign_cost",
        "cost_type",
        "cost_last_updated",
    )
    assert sorted(costs) == [
        (1, 100000, "digital_marketing", JUNE),
        (2, 0, "marketing", None),
    ]


def test_gross_uses_the_unrounded_mean_price(spark):
    lines = [("0.01", "100pcs"), ("0.01", "few"), ("0.02", "200"), (None, "3")]
    staging = make_staging(
        spark,
        line_prices=[
            {"order_id": "a", "price": p and Decimal(p), "quantity": q}
            for p, q in lines
        ],
    )
    assert collect_tuples(compute_line_totals(staging["line_prices"])) == [
        ("a", 4, 303, Decimal("0.01"), Decimal("4.04"), Decimal("5.00"))
    ]


def test_full_reload_replaces_existing_rows(spark, store):
    order_loads.upsert_orders(
        make_staging(spark, order_headers=[make_order_header("old", date(2023, 1, 1))]),
        store,
        JANUARY,
    )
    order_loads.reload_orders(
        make_staging(spark, order_headers=[make_order_header("new", date(2042, 1, 1))]),
        store,
        JUNE,
        FULL_RELOAD_RULES,
    )
    assert collect_tuples(store.read(FACT_ORDERS), "order_id", "order_date") == [
        ("new", None)
    ]


def test_incremental_refresh_updates_only_affected_months(spark, store):
    staging = make_staging(
        spark,
        order_headers=[
            make_order_header("untouched", date(2023, 1, 5)),
            make_order_header("moves", date(2023, 2, 5)),
            make_order_header("moves", date(2023, 3, 5), loaded_at=JANUARY),
            make_order_header(
                "gets its customer", date(2023, 4, 5), user_id="OLD_USER1"
            ),
            make_order_header("loses its date", date(2023, 5, 5)),
            make_order_header("loses its date", None, loaded_at=JANUARY),
            make_order_header("sent again", date(2023, 6, 5)),
            make_order_header("sent again", date(2023, 6, 5), loaded_at=JANUARY),
        ],
        customer_records=[make_job_row(1, "") | {"loaded_at": JANUARY}],
    )
    first_load, second_load = staging.in_two_loads(JANUARY)
    load_dimensions(staging.loaded_before(JANUARY), store, JANUARY)
    order_loads.catch_up_orders(*first_load, store, JANUARY)
    refresh_daily_sales(store)
    load_dimensions(staging, store, JUNE)
    for expected_months in ({"202302", "202303", "202304", "202305"}, set()):
        order_loads.catch_up_orders(*second_load, store, JUNE, drop_undated=True)
        assert refresh_daily_sales(store) == expected_months
    assert_same_rows(
        collect_tuples(store.read(DAILY_SALES), "month", "daily_customers"),
        [(1, 0), (3, 0), (4, 1), (6, 0)],
    )


def test_reapplying_costs_on_later_date_does_not_duplicate_facts(spark, store):
    staging = make_staging(spark, campaign_transactions=[{"campaign_id": "1"}])
    load_dimension(CAMPAIGN, staging, store, JANUARY)
    for run_at in (JANUARY, JUNE):
        campaigns.apply_costs(
            campaigns.get_latest_campaign_spend(staging), store, run_at
        )
    assert store.read(campaigns.FACT_CAMPAIGN_COST).count() == 1


def test_daily_sales_reflect_holiday_updates(spark, store):
    days = [date(2022, 5, 1), date(2023, 5, 1), date(2023, 6, 1)]
    staging = make_staging(
        spark, order_headers=[make_order_header(str(day), day) for day in days]
    )
    load_dimensions(staging, store, JUNE)
    order_loads.upsert_orders(staging, store, JUNE)
    refresh_daily_sales(store)
    for year, expected_months, expected_holidays in (
        (None, {"202205", "202305"}, days[:2]),
        (2022, {"202305"}, days[:1]),
    ):
        for _ in range(2):
            dimensions.mark_holidays(
                store,
                spark.createDataFrame(
                    [(year, 5, 1)] * 2, "year int, month int, day int"
                ),
            )
        assert refresh_daily_sales(store) == expected_months
        assert sorted(
            collect_tuples(
                store.read(DAILY_SALES).filter("date_category = 'Holiday'"), "full_date"
            )
        ) == list(zip(expected_holidays))
    assert (
        store.version(DIM_DATE).number == 3
        and len(refresh_daily_sales(store, in_full=True)) == 3
    )


def test_headers_outside_the_calendar_are_counted(spark, store):
    dimensions.load_calendar(store, JUNE)
    days = [None, date(2019, 12, 31), date(2019, 12, 31), date(2020, 1, 1)]
    assert (
        dimensions.check_calendar_coverage(
            make_staging(
                spark, order_headers=[make_order_header("a", day) for day in days]
            ),
            store,
        )
        == 2
    )


@pytest.mark.parametrize(
    ("order_ids", "stored"), [(["a", "a", "", None], 2), ([None], 0), ([], 0)]
)
def test_full_reload_report_matches_stored_row_count(spark, store, order_ids, stored):
    staging = make_staging(
        spark,
        order_headers=[
            make_order_header(order_id, date(2023, 1, 1)) for order_id in order_ids
        ],
    )
    report = order_loads.reload_orders(staging, store, JUNE, FULL_RELOAD_RULES)
    assert report.total_orders == store.read(FACT_ORDERS).count() == stored
