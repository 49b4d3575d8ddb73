import random

import pytest

from tests.support import collect_by_key, column
from watchmill.plans.landed import Landed
from watchmill.sources import csv_files
from watchmill.sources.csv_files import (
    DeliveredCsvLanding,
    ExportedCsvLanding,
    export_csv,
)
from watchmill.sources.schemas import SUPPORT, USERS, VIEWS


def test_csv_round_trip_preserves_arbitrary_text(spark, landing_of, tmp_path):
    # Fuzz with random strings of characters that need special handling in CSV.
    rng, alphabet = random.Random(2), [
        *'",\\\n\r\t #\0é',
        "\r\n",
        "\xa0",
        "\ufeff",
        "🎬",
        "a",
    ]
    values = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(4000)]
    rows = [tuple(values[start : start + 4]) for start in range(0, len(values), 4)]
    landing = landing_of(support=[*rows, (None, "", "N/A", "x" * 100_000)])

    export_csv(landing, SUPPORT, str(tmp_path))
    round_trip_df = ExportedCsvLanding(spark, str(tmp_path)).lines(SUPPORT)
    assert collect_by_key(round_trip_df, "line_no") == collect_by_key(
        landing.lines(SUPPORT), "line_no"
    )


def test_export_splits_large_source_into_multiple_files(
    spark, landing_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "EXPORT_FILE_LINES", 100)
    landing = landing_of(
        support=[(f"k{n}", "u1", "two\nlines", "") for n in range(250)]
    )

    export_csv(landing, SUPPORT, str(tmp_path))
    csv_landing = ExportedCsvLanding(spark, str(tmp_path))
    row_counts_df = (
        csv_landing.raw(SUPPORT)
        .selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
    )
    assert column(row_counts_df, "count") == [50, 100, 100]
    assert collect_by_key(csv_landing.lines(SUPPORT), "line_no") == collect_by_key(
        landing.lines(SUPPORT), "line_no"
    )


def test_delivered_rows_are_ordered_by_file_then_position(spark, tmp_path):
    csv_dir = tmp_path / "new files" / "users_raw.csv"
    csv_dir.mkdir(parents=True)
    header = "device,user_id,region,subscription_type\n"
    (csv_dir / "1 first.csv").write_text(
        f"{header}tv,u1,north,free\nweb,u1,south,free\n"
    )
    (csv_dir / "2.csv").write_text(
        header + "tablet,u1,east,free\n" * 50 + '"a,\nb",u2,NA,\n'
    )

    users = collect_by_key(
        Landed(DeliveredCsvLanding(spark, str(csv_dir.parent))).users, "user_id"
    )
    assert tuple(users["u1"]) == ("u1", "Free", "North", "TV")
    assert tuple(users["u2"]) == ("u2", "Unknown", "Unknown", "a,\nb")


def test_accepts_timestamp_header_as_alias_for_event_timestamp(spark, tmp_path):
    header = "event_id,user_id,content_id,event_type,watch_seconds,timestamp"
    (tmp_path / "views_raw.csv").write_text(
        f"{header}\r\nv1,u1,t1,play,5,2025-03-01 10:00:00\r\n"
    )
    views_df = DeliveredCsvLanding(spark, str(tmp_path)).lines(VIEWS)
    assert column(views_df, "event_timestamp") == ["2025-03-01 10:00:00"]


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    csv_dir = tmp_path / "users_raw.csv"
    csv_dir.mkdir()
    (csv_dir / "1.csv").write_text(
        "user_id,subscription_type,region,device\nu1,Free,North,TV\n"
    )
    (csv_dir / "2.csv").write_text(
        "user_id,subscription_type,device,region\nu2,Free,TV,North\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        DeliveredCsvLanding(spark, str(tmp_path)).lines(USERS).collect()
