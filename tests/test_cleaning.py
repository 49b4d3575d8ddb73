from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    collect_by_key,
    query_expected_rows,
    collect_rows,
)
from watchmill.jobs.silver import clean_sources
from watchmill.plans.landed import Landed
from watchmill.queries import cleaning
from watchmill.sources.schemas import ADS, CONTENT, SOURCES, VIEWS

NOON = "2025-03-03 12:00:00"


@pytest.fixture(scope="module")
def dirty(landing_of):
    """Build a landing zone of synthetic rows that each violate one cleaning rule."""
    return landing_of(
        users=[
            ("u1", " FREE\xa0", "N/A", "smart tv"),
            ("u1", "Premium", "North", "Web"),
            ("U1", None, " ", "Console"),
            (None, "Free", "North", "TV"),
            ("null", "Free", "North", "TV"),
        ],
        content=[
            ("t1", " Drama ", None, "2025-13-40", "50"),
            ("t2", "drama", "", None, "-5"),
        ],
        views=[
            ("v1", "u1", "t1", " PLAY", "21600", NOON),
            ("v2", "u1", "t1", None, "21600.001", f" {NOON}\t"),
            ("v3", "U1", "t2", "Réglage", "0.005", NOON),
            ("v4", "u1", "t1", "play", "-0.001", NOON),
            ("v5", "u1", "t1", "play", "1", "pending"),
            ("v5", "u1", "t1", "play", "1", NOON),
            ("v6", "u1 ", "t9", "play", "1", NOON),
            ("v7", "null", "t1", "play", "1", "pending"),
            ("", "u1", "t1", "play", "1", NOON),
        ],
        ads=[
            ("a1", "u1", "t1", None, "0", " Clicked", NOON),
            ("a2", "u1", "t1", " c1", "clicked", "YES", NOON),
            ("a3", "u1", "t1", "c1", "1.0", "2", NOON),
        ],
        subscriptions=[
            ("s1", "u1", "gold", "canceled", "soon"),
            ("s1", "u1", "Basic", "active", "2025-01-01"),
        ],
    )


def test_user_deduplication_keeps_first_row(dirty):
    assert sorted(map(tuple, Landed(dirty).users.collect())) == [
        ("U1", "Unknown", "", "Console"),
        ("u1", "Free", "Unknown", "Smart TV"),
    ]


def test_later_duplicate_does_not_replace_dropped_view(dirty):
    views = collect_by_key(Landed(dirty).cleaned(VIEWS), "event_id")
    assert {
        key: (view.event_type, view.watch_seconds) for key, view in views.items()
    } == {
        "v1": ("play", Decimal(21600)),
        "v2": ("unknown", None),
        "v3": ("réglage", Decimal("0.01")),
        "v4": ("play", None),
    }


def test_click_implies_impression(dirty):
    ads = collect_by_key(Landed(dirty).cleaned(ADS), "ad_event_id")
    assert {
        key: (ad.campaign_id, ad.impression, ad.click) for key, ad in ads.items()
    } == {
        "a1": ("UNKNOWN", 1, 1),
        "a2": (" c1", 1, 1),
        "a3": ("c1", None, None),
    }


def test_keeps_subscription_without_start_date(dirty):
    assert tuple(Landed(dirty).subscriptions.first()) == (
        "s1",
        "u1",
        "Premium",
        "unknown",
        None,
    )


def test_writes_cleaned_rows_to_silver_and_overwrites_on_rerun(dirty, store):
    clean_sources(dirty, store)
    report = collect_by_key(
        clean_sources(dirty, store).drop("reported_at"), "table_name"
    )

    assert report["users"][1:] == (5, 2, 1, 0, 0, 0, 2)
    assert report["views"][1:] == (9, 1, 1, 2, 1, 1, 4)
    assert report["support"][1:] == (0, 0, 0, 0, 0, 0, 0)
    for source in SOURCES:
        silver_df = store.read(source.name)
        with_lineage_df = silver_df.filter(
            f"source_file = '{source.file_name}' AND ingested_at IS NOT NULL"
        )
        expected = query_expected_rows(dirty.folder, f"clean_{source.name}")
        assert_same_rows(
            collect_rows(with_lineage_df.drop("source_file", "ingested_at")), expected
        )


@pytest.mark.parametrize(
    "audit",
    [
        cleaning.cleaning_repairs,
        cleaning.cleaning_dropped_lines,
        cleaning.raw_quality_report,
    ],
)
def test_dirty_data_audits_match_reference_sql(spark, dirty, audit):
    assert_same_rows(
        collect_rows(audit(spark, dirty.folder)),
        query_expected_rows(dirty.folder, audit.__name__),
    )


@pytest.mark.parametrize(
    ("durations", "median"),
    [
        (["10", "30", "1000"], 30.0),
        (["47", "47.01"], 47.01),
        (["1.004", "1.004", "1.0059", "9"], 1.0),
        (["0", "0", "0", "8"], 0.0),
        (["-1", "47 mins"], None),
    ],
)
def test_imputes_invalid_durations_with_exact_median(landing_of, durations, median):
    titles = [(f"t{i}", "", "", "", duration) for i, duration in enumerate(durations)]
    dropped_rows = [("t0", "", "", "", "5000"), (None, "", "", "", "5000")]
    cleaned_df = Landed(landing_of(content=[*titles, *dropped_rows, ("gap",)])).cleaned(
        CONTENT
    )
    assert collect_by_key(cleaned_df, "content_id")["gap"][-2:] == (median, True)


def test_approximate_median_is_within_rank_tolerance(spark, landing_of):
    titles = [(f"t{i}", "", "", "", str(i * 0.37)) for i in range(30_000)]
    landing_dir = landing_of(
        content=[*titles, ("gap",), ("negative", "", "", "", "-1")]
    ).folder
    rows = cleaning.approx_duration_imputation(spark, landing_dir).collect()

    (imputed,) = {title.duration_min for title in rows if title.duration_imputed}
    observed = [title.own_duration_min for title in rows if not title.duration_imputed]
    assert len(observed) == len(titles)
    assert sum(value <= imputed for value in observed) / len(observed) == pytest.approx(
        0.5, abs=0.001
    )
