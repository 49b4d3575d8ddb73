"""End-to-end tests that build and query a store through the CLI."""

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from tests.support import START, arrow_table, assert_same_rows, query_expected_rows
from watchmill import cli
from watchmill.functions.times import utc_now
from watchmill.models.churn_features import FEATURES
from watchmill.queries.defaults import NOW
from watchmill.sources.schemas import ACK_REQUEST_SCHEMA, SOURCES


@pytest.fixture(scope="module")
def watchmill(spark, tmp_path_factory):
    """Provide a helper that runs a CLI command against a store and returns any output rows."""

    def run(store: Path, *args) -> list[dict] | None:
        output_path = tmp_path_factory.mktemp("output") / "result"
        cli.main([*map(str, args), "--store", str(store), "--output", str(output_path)])
        return pq.read_table(output_path).to_pylist() if output_path.exists() else None

    return run


@pytest.fixture(scope="module")
def built(watchmill, sample, tmp_path_factory) -> Path:
    """Build a store with a full run over the sample data, delivered as plain CSV files."""
    csv_dir = tmp_path_factory.mktemp("csv")
    store = tmp_path_factory.mktemp("store")
    for source in SOURCES:
        raw_table = pq.read_table(f"{sample}/{source.raw_name}.parquet").sort_by(
            "line_no"
        )
        pyarrow.csv.write_csv(
            raw_table.select(source.columns), csv_dir / source.file_name
        )
    watchmill(store, "run", "full", "--landing", csv_dir, "--csv", "--retry-delay", 0)
    return store


@pytest.fixture(scope="module")
def streamed(watchmill, built, sample, tmp_path_factory) -> Path:
    """Copy the ``built`` store and stream the sample messages into the copy."""
    store = shutil.copytree(built, tmp_path_factory.mktemp("streamed") / "store")
    inbox = tmp_path_factory.mktemp("inbox")
    checkpoint_dir = tmp_path_factory.mktemp("progress")
    shutil.copy(f"{sample}/stream_messages.parquet", inbox)
    options = ("--drain", "--live-tables")
    watchmill(
        store, "stream", "--inbox", inbox, "--checkpoint", checkpoint_dir, *options
    )
    return store


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        ("content_performance", "mart_content_performance"),
        ("content_scorecard", "content_scorecard"),
        ("exposure_share", "exposure_share"),
        ("engagement_segments", "engagement_segments"),
        ("content_daily_trend", "content_daily_trend"),
        ("recommendation_signals", "recommendation_signals"),
        ("subscriber_profile", "subscriber_360"),
        ("recent_activity", "recent_activity"),
        ("recent_tickets", "recent_tickets"),
        ("campaigns", "campaign_summary"),
        ("dashboard_series", "dashboard_series"),
        ("anomalies", "detect_anomalies"),
        ("forecast", "forecast_with_history"),
    ],
)
def test_reports_match_reference_sql(watchmill, built, sample, report, statement):
    assert_same_rows(
        watchmill(built, "report", report), query_expected_rows(sample, statement)
    )


@pytest.mark.parametrize("report", ["audience_live", "audience_by_device", "live_feed"])
def test_live_reports_include_streamed_events(watchmill, streamed, sample, report):
    assert_same_rows(
        watchmill(streamed, "report", report, "--now", NOW),
        query_expected_rows(sample, report),
    )


def test_live_tables_can_be_read(watchmill, streamed, sample):
    assert_same_rows(
        watchmill(streamed, "live", "sessions"),
        query_expected_rows(sample, "stream_sessions"),
    )


def test_reports_filter_by_content_id_or_genre(watchmill, built, sample):
    title = query_expected_rows(sample, "content_scorecard")[3]
    scorecard = watchmill(
        built, "report", "content_scorecard", "--content-id", title["content_id"]
    )
    assert_same_rows(scorecard, [title])

    top_titles = [
        row
        for row in query_expected_rows(sample, "top_content")
        if row.pop("list_scope") == "genre"
    ]
    genre = top_titles[0]["genre"]
    genre_rows = watchmill(built, "report", "top_content", "--genre", genre)
    assert_same_rows(genre_rows, [row for row in top_titles if row["genre"] == genre])


def test_risk_reports_are_consistent(watchmill, built, sample):
    (riskiest,) = watchmill(built, "report", "churn_risk", "--limit", 1)
    (health,) = watchmill(
        built, "report", "subscriber_health", "--user-id", riskiest["user_id"]
    )
    (alert,) = watchmill(
        built, "report", "related_alerts", "--user-id", riskiest["user_id"]
    )
    assert (health["health_label"], alert["alert_type"]) == (
        "critical",
        "retention_campaign",
    )
    outbox = watchmill(built, "report", "pending_notifications")
    assert alert["alert_id"] in [row["alert_id"] for row in outbox]

    summary = {
        row["item"]: row["amount"] for row in watchmill(built, "report", "risk_summary")
    }
    assert summary[riskiest["user_id"]] == riskiest["churn_probability"]
    assert (
        summary["low"] + summary["medium"] + summary["high"]
        == riskiest["total_matches"]
    )
    assert summary["content_surges"] == len(
        query_expected_rows(sample, "content_surges")
    )
    (kpis,) = watchmill(built, "report", "dashboard_kpis")
    assert summary["editorial_notification/info"] == kpis["open_info"]


def test_reports_run_log_and_health_checks(watchmill, streamed, sample):
    attempts = watchmill(streamed, "report", "recent_runs")
    assert [attempt["status"] for attempt in attempts] == ["success"] * 9
    checks = {
        row["check_name"]: row
        for row in watchmill(streamed, "check", "--min-views", 10**6)
    }
    assert checks["dead_letters"]["measured"] == len(
        query_expected_rows(sample, "stream_dead_letters")
    )
    assert (checks["view_volume"]["status"], checks["run_failures"]["status"]) == (
        "fail",
        "pass",
    )


def test_maintenance_commands(watchmill, built, sample, tmp_path):
    store = shutil.copytree(built, tmp_path / "store")
    (latest_alert,) = watchmill(store, "report", "alerts", "--limit", 1)
    request = (1, latest_alert["alert_id"], "a made-up analyst", "analyst", None, START)
    pq.write_table(
        arrow_table(ACK_REQUEST_SCHEMA, [request]), tmp_path / "requests.parquet"
    )
    watchmill(store, "acknowledge", tmp_path / "requests.parquet")
    assert len(watchmill(store, "report", "alerts", "--status", "acknowledged")) == 1

    watchmill(store, "merge-histories", "--landing", sample)
    assert (
        len(watchmill(store, "read", "alert_history")) == latest_alert["total_matches"]
    )

    watchmill(store, "lookback", "2025-06-20")
    watchmill(store, "compact", "mart_watch_time")
    mart = watchmill(store, "read", "mart_watch_time")
    assert_same_rows(mart, query_expected_rows(sample, "mart_watch_time"))


def test_full_run_drops_streamed_rows(
    spark, watchmill, built, streamed, sample, tmp_path
):
    store = shutil.copytree(streamed, tmp_path / "store")
    row_counts = watchmill(
        store, "run", "full", "--landing", sample, "--retry-delay", 0
    )
    assert_same_rows(row_counts, watchmill(built, "report", "row_counts"))
    assert spark.table("stg_fact_view").count() == len(
        query_expected_rows(sample, "clean_views")
    )


def test_rejects_unsupported_report_option(watchmill, tmp_path):
    with pytest.raises(SystemExit, match="takes no genre"):
        watchmill(tmp_path, "report", "campaigns", "--genre", "Drama")


@pytest.mark.parametrize(
    ("table", "stamp"),
    [
        ("engagement_drops", "detected_at"),
        ("watch_time_forecast", "generated_at"),
        ("churn_risk_scores", "computed_at"),
        ("dead_letters", "failed_at"),
    ],
)
def test_stored_rows_have_utc_write_timestamp(watchmill, streamed, table, stamp):
    (written_at,) = {row[stamp] for row in watchmill(streamed, "read", table)}
    assert timedelta(0) <= utc_now() - written_at < timedelta(hours=1)


def test_churn_scores_include_input_features(watchmill, built, sample):
    scores = watchmill(built, "read", "churn_risk_scores")
    actual = [{"user_id": row["user_id"], **row["features_used"]} for row in scores]
    expected = query_expected_rows(sample, "churn_features")
    assert_same_rows(
        actual,
        [{name: row[name] for name in ("user_id", *FEATURES)} for row in expected],
    )
