"""Data dictionary of all tables that the jobs write to a store."""

from dataclasses import dataclass

from watchmill.sources.schemas import (
    ACK_REQUEST_SCHEMA,
    ALERT_SCHEMA,
    AUDIT_ENTRY_TYPE,
    MESSAGE_SCHEMA,
    RUN_LOG_SCHEMA,
)


@dataclass(frozen=True)
class TableSpec:
    """Schema and storage layout of a table.

    ``dated_by`` is the date or timestamp column used for monthly partitioning. ``stamp`` names an
    extra audit column set to the write time. Upserts require a ``key``, which must include
    ``dated_by`` if the table is partitioned.

    ``clustered`` rebalances writes by day and sorts them by time. This keeps the file count from
    growing with the task count and enables data skipping from file statistics. For formats without
    statistics, ``daily_folders`` partitions by day so that reads can prune partitions instead.
    ``looked_up`` writes Bloom filters on the key for point lookups.

    ``packed`` enables stronger compression and is used for event tables. Dimensions leave it off,
    as Spark would underestimate the size of large ones and broadcast them.
    """

    columns: str
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    stamp: str | None = None
    looked_up: bool = False
    clustered: bool = False
    daily_folders: bool = False
    packed: bool = False
    file_format: str = "parquet"

    @property
    def schema(self) -> str:
        return (
            f"{self.columns}, {self.stamp} TIMESTAMP_NTZ"
            if self.stamp
            else self.columns
        )


SILVER = {
    "users": TableSpec(
        """user_id STRING, subscription_type STRING, region STRING, device STRING,
        source_file STRING""",
        stamp="ingested_at",
    ),
    "content": TableSpec(
        """content_id STRING, genre STRING, language STRING, release_date DATE, duration_min DOUBLE,
        duration_imputed BOOLEAN, source_file STRING""",
        stamp="ingested_at",
    ),
    "views": TableSpec(
        """event_id STRING, user_id STRING, content_id STRING, event_type STRING,
        watch_seconds DECIMAL(10,2), event_timestamp TIMESTAMP_NTZ, source_file STRING""",
        packed=True,
        stamp="ingested_at",
    ),
    "ads": TableSpec(
        """ad_event_id STRING, user_id STRING, content_id STRING, campaign_id STRING,
        impression INT, click INT, event_timestamp TIMESTAMP_NTZ, source_file STRING""",
        packed=True,
        stamp="ingested_at",
    ),
    "subscriptions": TableSpec(
        """subscription_id STRING, user_id STRING, plan STRING, status STRING, start_date DATE,
        source_file STRING""",
        stamp="ingested_at",
    ),
    "support": TableSpec(
        """ticket_id STRING, user_id STRING, issue_type STRING, created_at TIMESTAMP_NTZ,
        source_file STRING""",
        stamp="ingested_at",
    ),
}

# In event fact tables, msg_no and received_at come from the stream message (null for batch rows).
WAREHOUSE = {
    "dim_user": TableSpec(
        """user_key BIGINT, user_id STRING, subscription_type STRING, region STRING, device STRING,
        source_file STRING""",
        key=("user_id",),
        stamp="loaded_at",
    ),
    "dim_content": TableSpec(
        """content_key BIGINT, content_id STRING, genre STRING, language STRING, release_date DATE,
        duration_min DOUBLE, source_file STRING""",
        key=("content_id",),
        stamp="loaded_at",
    ),
    "dim_device": TableSpec(
        "device_key BIGINT, device_name STRING", key=("device_name",)
    ),
    "dim_geography": TableSpec("geography_key BIGINT, region STRING", key=("region",)),
    "dim_campaign": TableSpec(
        "campaign_key BIGINT, campaign_id STRING", key=("campaign_id",)
    ),
    "dim_date": TableSpec(
        """date_key INT, full_date DATE, year INT, quarter INT, month INT, month_name STRING,
        day INT, day_of_week INT, day_name STRING, is_weekend BOOLEAN""",
        key=("date_key",),
    ),
    "fact_view": TableSpec(
        """event_id STRING, user_key BIGINT, content_key BIGINT, device_key BIGINT,
        geography_key BIGINT, date_key INT, event_timestamp TIMESTAMP_NTZ, event_type STRING,
        watch_seconds DECIMAL(10,2), source_file STRING, msg_no BIGINT,
        received_at TIMESTAMP_NTZ""",
        key=("event_id",),
        looked_up=True,
        packed=True,
        dated_by="event_timestamp",
        clustered=True,
        stamp="loaded_at",
    ),
    "fact_ad": TableSpec(
        """ad_event_id STRING, user_key BIGINT, content_key BIGINT, campaign_key BIGINT,
        geography_key BIGINT, date_key INT, event_timestamp TIMESTAMP_NTZ, impression INT,
        click INT, source_file STRING, msg_no BIGINT,
        received_at TIMESTAMP_NTZ""",
        key=("ad_event_id",),
        looked_up=True,
        packed=True,
        dated_by="event_timestamp",
        clustered=True,
        stamp="loaded_at",
    ),
    "fact_subscription": TableSpec(
        """subscription_id STRING, user_key BIGINT, start_date_key INT, start_date DATE,
        plan STRING, status STRING, source_file STRING""",
        key=("subscription_id",),
        stamp="loaded_at",
    ),
    "fact_support": TableSpec(
        """ticket_id STRING, user_key BIGINT, date_key INT, created_at TIMESTAMP_NTZ,
        issue_type STRING, source_file STRING""",
        key=("ticket_id",),
        dated_by="created_at",
        clustered=True,
        stamp="loaded_at",
    ),
}

MARTS = {
    "mart_watch_time": TableSpec(
        """full_date DATE, genre STRING, device_name STRING, total_watch_seconds DECIMAL(20,2),
        view_count BIGINT, avg_watch_seconds DOUBLE, change_vs_prev_day DECIMAL(20,2)""",
        key=("full_date", "genre", "device_name"),
        dated_by="full_date",
    ),
    "mart_completion_rate": TableSpec(
        """full_date DATE, genre STRING, avg_completion_rate DOUBLE, sample_size BIGINT,
        change_vs_prev_day DOUBLE"""
    ),
    "mart_retention": TableSpec(
        """full_date DATE, active_users BIGINT, retained_from_prev_day BIGINT,
        day_over_day_retention_rate DOUBLE"""
    ),
    "mart_subscriber_growth": TableSpec(
        """full_date DATE, new_subscriptions BIGINT, new_active_subscriptions BIGINT,
        new_cancelled_subscriptions BIGINT, cumulative_subscriptions BIGINT,
        change_vs_prev_day BIGINT"""
    ),
    "mart_ad_performance": TableSpec(
        """full_date DATE, campaign_id STRING, ad_opportunities BIGINT, impressions BIGINT,
        clicks BIGINT, ad_fill_rate DOUBLE, ctr DOUBLE, estimated_revenue_usd DECIMAL(20,2),
        assumed_cpm_usd DECIMAL(10,2), streamed_events BIGINT, last_msg_no BIGINT""",
        key=("full_date", "campaign_id"),
        dated_by="full_date",
    ),
    "mart_content_performance": TableSpec(
        """content_id STRING, genre STRING, language STRING, total_views BIGINT,
        total_watch_seconds DECIMAL(20,2), avg_watch_seconds DOUBLE, unique_viewers BIGINT,
        completions BIGINT"""
    ),
    "mart_engagement_daily": TableSpec(
        """user_id STRING, full_date DATE, date_key INT, total_watch_seconds DECIMAL(20,2),
        session_count BIGINT, completion_rate DOUBLE""",
        dated_by="full_date",
    ),
}

MODELS = {
    "churn_model": TableSpec(
        """feature STRING, category STRING, coefficient DOUBLE, center DOUBLE, spread DOUBLE,
        user_count BIGINT""",
        stamp="fitted_at",
    ),
    "churn_evaluation": TableSpec(
        """user_count BIGINT, churn_rate DOUBLE, test_users BIGINT, threshold DOUBLE, tp BIGINT,
        fp BIGINT, fn BIGINT, tn BIGINT, accuracy DOUBLE, precision_rate DOUBLE, recall_rate DOUBLE,
        f1 DOUBLE, roc_auc DOUBLE""",
        stamp="computed_at",
    ),
    "churn_risk_scores": TableSpec(
        """user_id STRING, churn INT, is_test BOOLEAN, probability DOUBLE, churn_probability DOUBLE,
        risk_tier STRING, model_version STRING,
        features_used STRUCT<total_watch_seconds: DECIMAL(20,2), session_count: BIGINT,
            avg_completion_rate: DOUBLE, days_since_last_active: INT, plan: STRING, region: STRING,
            device: STRING>""",
        stamp="computed_at",
    ),
    "engagement_drops": TableSpec(
        """detected_date DATE, metric STRING, actual_value DECIMAL(20,2),
        expected_value DECIMAL(20,2), z_score DOUBLE, severity STRING""",
        stamp="detected_at",
    ),
    "ad_anomalies": TableSpec(
        """campaign_id STRING, metric STRING, detected_date DATE, actual_value DECIMAL(20,4),
        expected_value DECIMAL(20,4), z_score DOUBLE, severity STRING""",
        stamp="detected_at",
    ),
    "content_surges": TableSpec(
        """content_id STRING, detected_date DATE, view_count BIGINT, expected_views DECIMAL(20,2),
        z_score DOUBLE, trend_type STRING""",
        stamp="detected_at",
    ),
    "watch_time_forecast": TableSpec(
        """forecast_date DATE, predicted_watch_seconds DOUBLE, lower_bound DOUBLE,
        upper_bound DOUBLE, model_version STRING""",
        stamp="generated_at",
    ),
}

ALERTS = {
    "alerts": TableSpec(
        f"""{ALERT_SCHEMA}, rule_rank INT, notify BOOLEAN, accepted_request_id BIGINT,
        recorded_entry_ids ARRAY<BIGINT>""",
        key=("alert_id",),
    ),
    "highest_retired_id": TableSpec("alert_id BIGINT"),
    "ack_outcomes": TableSpec(
        f"{ACK_REQUEST_SCHEMA}, outcome STRING", key=("request_id",)
    ),
}

HISTORY = {
    "subscription_history": TableSpec(
        """subscription_id STRING,
        earliest STRUCT<line_no: BIGINT, user_id: STRING, plan: STRING, start_date: DATE,
            status: STRING>,
        latest STRUCT<line_no: BIGINT, status: STRING, landed_on: DATE>,
        rows_by_delivery MAP<DATE, BIGINT>""",
        key=("subscription_id",),
    ),
    "alert_history": TableSpec(
        f"""alert_type STRING, related_entity STRING, trigger_reason STRING,
        earliest STRUCT<alert_id: BIGINT, severity: STRING, status: STRING, owner: STRING,
            triggered_at: TIMESTAMP_NTZ, audit_log: ARRAY<{AUDIT_ENTRY_TYPE}>>,
        latest STRUCT<triggered_at: TIMESTAMP_NTZ>,
        rows_by_delivery MAP<DATE, BIGINT>""",
        key=("alert_type", "related_entity", "trigger_reason"),
    ),
}

STREAM = {
    "dead_letters": TableSpec(
        f"{MESSAGE_SCHEMA}, reason STRING",
        key=("msg_no",),
        dated_by="received_at",
        stamp="failed_at",
        daily_folders=True,
        packed=True,
        file_format="json",
    ),
    "message_outcomes": TableSpec(
        "msg_no BIGINT, topic STRING, outcome STRING, event_key STRING", key=("msg_no",)
    ),
    "replay_outcomes": TableSpec(
        "msg_no BIGINT, topic STRING, first_reason STRING, outcome STRING, final_reason STRING",
        stamp="replayed_at",
    ),
    "progress": TableSpec(
        """msg_no BIGINT, topic STRING, partition_no INT, received_at TIMESTAMP_NTZ,
        consumed_at TIMESTAMP_NTZ, is_rejected BOOLEAN, messages_seen BIGINT,
        dead_lettered BIGINT""",
        key=("msg_no",),
        dated_by="received_at",
    ),
    "hourly_volume": TableSpec(
        """topic STRING, partition_no INT, hour_start TIMESTAMP_NTZ, consumed_hour TIMESTAMP_NTZ,
        message_count BIGINT, dead_letter_count BIGINT, first_received_at TIMESTAMP_NTZ""",
        key=("topic", "partition_no", "hour_start", "consumed_hour"),
        dated_by="hour_start",
    ),
    "window_audience": TableSpec(
        "window_start TIMESTAMP_NTZ, device_name STRING, event_count BIGINT, user_count BIGINT",
        key=("window_start", "device_name"),
        dated_by="window_start",
    ),
    "visit_titles": TableSpec(
        """user_id STRING, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, content_id STRING,
        full_date DATE, event_count BIGINT, total_watch_seconds DECIMAL(20,2)""",
        key=("user_id", "started_at", "ended_at", "content_id", "full_date"),
        dated_by="full_date",
        clustered=True,
        daily_folders=True,
    ),
    "day_watch_time": TableSpec(
        """full_date DATE, genre STRING, view_count BIGINT, total_watch_seconds DECIMAL(20,2),
        late_count BIGINT, late_watch_seconds DECIMAL(20,2)""",
        key=("full_date", "genre"),
        dated_by="full_date",
    ),
    "arrival_clock": TableSpec("received_at TIMESTAMP_NTZ"),
}

OPERATIONS = {
    "run_log": TableSpec(
        f"{RUN_LOG_SCHEMA}, attempt INT, row_counts MAP<STRING, BIGINT>"
    ),
    "cleaning_report": TableSpec(
        """table_name STRING, raw_rows BIGINT, duplicate_rows BIGINT, missing_key_rows BIGINT,
        unknown_user_rows BIGINT, unknown_content_rows BIGINT, bad_time_rows BIGINT,
        clean_rows BIGINT""",
        stamp="reported_at",
    ),
    "health_report": TableSpec(
        """check_name STRING, category STRING, measured DOUBLE, threshold STRING, status STRING,
        overall_status STRING""",
        stamp="checked_at",
    ),
    "table_sizes": TableSpec("table_name STRING, row_count BIGINT", stamp="counted_at"),
    "mart_violations": TableSpec(
        "test_type STRING, target STRING, mart_name STRING, violating_row STRING",
        stamp="tested_at",
    ),
}

LAYERS = {
    "silver": SILVER,
    "warehouse": WAREHOUSE,
    "marts": MARTS,
    "models": MODELS,
    "alerts": ALERTS,
    "history": HISTORY,
    "stream": STREAM,
    "operations": OPERATIONS,
}
LAYER_BY_TABLE = {name: layer for layer, tables in LAYERS.items() for name in tables}

# Tables whose row counts are recorded alongside the health report.
COUNTED_TABLES = (*WAREHOUSE, "alerts", "churn_risk_scores")
