from tests.support import (
    assert_same_rows,
    day,
    query_expected_rows,
    minute,
    collect_rows,
)
from watchmill.jobs.histories import merge_by_month, merge_batch
from watchmill.operators import histories
from watchmill.plans.landed import Landed
from watchmill.sources.schemas import SUBSCRIPTIONS


def test_subscription_status_is_independent_of_monthly_batching(landing_of, store):
    landing = landing_of(
        users=[("u1",)],
        subscriptions=[
            (1, day(40), "s1", "u1", "Basic", "active", "2025-01-01"),
            (2, day(0), "s1", "nobody", "Gold", "paused", None),
            (3, day(0), "s1", None, None, "???", None),
            (4, day(40), "s2", "nobody", "Basic", "active", None),
            (5, day(0), "s2", "u1", "Basic", "active", None),
            (6, day(0), None, "u1", "Basic", "active", None),
        ],
    )
    updates_df = histories.clean_status_updates(landing.lines(SUBSCRIPTIONS))
    history_spec = histories.SUBSCRIPTION_HISTORY
    march = day(0).replace(day=1)
    merge_batch(store, history_spec, updates_df.filter("line_no = 2"), march)
    merge_by_month(store, history_spec, updates_df)
    remerged_df = merge_by_month(store, history_spec, updates_df)

    current_rows = collect_rows(
        histories.get_current_subscriptions(remerged_df, Landed(landing).users)
    )
    assert [
        (row["first_status"], row["status"], row["line_count"]) for row in current_rows
    ] == [("active", "unknown", 3)]
    assert_same_rows(
        current_rows, query_expected_rows(landing.folder, "subscription_status_upsert")
    )


def test_alert_deduplication_matches_null_entities_but_not_empty_strings(
    landing_of, store
):
    def make_alert(alert_id, entity, day_offset):
        audit_log = [{"event": "created", "detail": f"alert {alert_id}"}]
        fields = (
            "content_alert",
            "info",
            "open",
            "team",
            "reason",
            entity,
            False,
            None,
        )
        return alert_id, *fields, audit_log, minute(day_offset * 24 * 60)

    landing = landing_of(
        stored_alerts=[
            make_alert(1, None, 40),
            make_alert(2, None, 0),
            make_alert(3, "", 0),
        ]
    )
    history_df = merge_by_month(store, histories.ALERT_HISTORY, landing.alerts())

    assert {row.earliest.audit_log[0].detail for row in history_df.collect()} == {
        "alert 1",
        "alert 3",
    }
    distinct_alerts = collect_rows(histories.get_distinct_alerts(history_df))
    assert_same_rows(
        distinct_alerts, query_expected_rows(landing.folder, "alert_dedupe_merge")
    )
