import pytest

from tests.support import (
    assert_same_rows,
    collect_by_key,
    column,
    day,
    query_expected_rows,
    collect_rows,
)
from watchmill.jobs import warehouse
from watchmill.jobs.silver import clean_sources
from watchmill.operators.star import FACT_VIEW
from watchmill.plans.stored import read_fact
from watchmill.queries import warehouse as queries

NOON = "2025-03-03 12:00:00"


def through_silver(landing, store, facts):
    clean_sources(landing, store)
    return warehouse.load(store, facts)


@pytest.fixture(scope="module")
def deliveries(landing_of):
    """User u2 arrives after their view; a revision of v1 arrives late with a lower line number."""
    return landing_of(
        users=[
            (1, day(0), "u1", "Free", "North", "TV"),
            (2, day(9), "u2", "Free", " ", "Web"),
        ],
        content=[("t1", "Drama", "English", "", "50")],
        views=[
            (1, day(9), "v1", "u1", "t1", "revised", "9", NOON),
            (2, day(0), "v1", "u1", "t1", "play", "5", NOON),
            (3, day(0), "v2", "u2", "t1", "pause", "7", "2025-04-01 00:00:00"),
        ],
    )


@pytest.mark.parametrize("load", [through_silver, warehouse.load_landed])
def test_incremental_load_inserts_late_rows_and_preserves_existing_rows(
    deliveries, store, load
):
    load(deliveries.before(day(5)), store, [FACT_VIEW])
    first_user = store.read("dim_user").first()
    first_view = store.read("fact_view").first()
    inserted = load(deliveries, store, [FACT_VIEW])

    assert column(inserted["fact_view"], "event_id") == ["v2"]
    assert column(inserted["dim_date"], "date_key") == [20250401]
    assert inserted["dim_user"].first().user_key > first_user.user_key
    assert first_user in store.read("dim_user").collect()
    assert first_view in store.read("fact_view").collect()
    joined_df = read_fact(store, FACT_VIEW, *FACT_VIEW.dimensions)
    assert column(joined_df, "event_type", "event_id") == ["play", "pause"]
    assert column(joined_df, "region", "event_id") == ["North", ""]


def test_missing_dimension_member_is_reported_as_broken_reference(deliveries, store):
    warehouse.load_landed(deliveries, store, [FACT_VIEW])
    store.replace("dim_device", store.read("dim_device").filter("device_name = 'TV'"))
    tables = collect_by_key(warehouse.describe(store), "table_name")
    assert tables["fact_view"][1:] == (2, "v1", "v2", 1)
    assert tables["fact_ad"][1:] == (0, None, None, 0)


def test_surrogate_keys_are_unique_and_stable(spark, sample, many_tasks):
    members = collect_by_key(
        queries.surrogate_keys(spark, sample), "dimension", "surrogate_key"
    ).values()
    first_runs = {}
    for row in sorted(
        query_expected_rows(sample, "offered_keys"), key=lambda row: row["run_no"]
    ):
        if row["table_name"].startswith("dim_") and row["table_name"] != "dim_date":
            first_runs.setdefault(
                (row["table_name"], row["business_key"]), row["run_no"]
            )

    assert sorted(member[:3] for member in members) == sorted(
        (*key, run_no) for key, run_no in first_runs.items()
    )
    for member in members:
        expected_key = member.surrogate_key if member.first_run == 1 else None
        assert member.key_after_first_run == expected_key


def test_devices_and_regions_map_one_to_one_to_surrogate_keys(spark, sample):
    users = queries.dim_user(spark, sample)
    profiles = users.drop("user_key", "device_key", "geography_key")
    assert_same_rows(collect_rows(profiles), query_expected_rows(sample, "clean_users"))
    for name_col, key_col in (("device", "device_key"), ("region", "geography_key")):
        pairs = users.select(name_col, key_col).distinct()
        assert len(collect_by_key(pairs, name_col)) == len(
            collect_by_key(pairs, key_col)
        )
