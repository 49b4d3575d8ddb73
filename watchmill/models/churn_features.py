"""Features, labels and the train/test split for the churn model."""

from pyspark.sql import DataFrame

from watchmill.functions.sql import exprs, is_one_of
from watchmill.operators.marts import lifetime_engagement
from watchmill.toolkit.frames import with_global_aggregates
from watchmill.toolkit.ranking import with_running_totals
from watchmill.toolkit.scratch import materialize

NUMERIC_FEATURES = (
    "total_watch_seconds",
    "session_count",
    "avg_completion_rate",
    "days_since_last_active",
)
CATEGORICAL_FEATURES = ("plan", "region", "device")
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

IS_CHURNED = is_one_of("status", ("cancelled", "expired"))
NEVER_ACTIVE_DAYS = 999

TEST_FRACTION = 0.2
SPLIT_SEED = 42
SPLIT_BAND_BITS = 12


def build_churn_labels(subscriptions: DataFrame) -> DataFrame:
    """Return the plan and churn label from each subscriber's latest subscription.

    A subscription with a null start date is treated as the latest.
    """
    recency_key = "struct(start_date IS NULL, start_date, subscription_id)"
    latest = subscriptions.groupBy("user_id").agg(
        *exprs(
            f"max_by(struct(plan, int({IS_CHURNED}) AS churn), {recency_key}) AS latest"
        )
    )
    return latest.selectExpr("user_id", "latest.*")


def churn_features(
    users: DataFrame, subscriptions: DataFrame, engagement_mart: DataFrame
) -> DataFrame:
    """Build the features and churn label for every user with a subscription.

    For subscribers who never watched, inactivity is imputed as the maximum among those who did.
    """
    all_users = materialize(
        users.select("user_id", "region", "device")
        .join(build_churn_labels(subscriptions), "user_id", "left")
        .join(lifetime_engagement(engagement_mart), "user_id", "left")
    )
    subscribers = with_global_aggregates(
        all_users.filter("churn IS NOT NULL"),
        all_users,
        last_day="max(last_active_date)",
        longest_absent_since="min(last_active_date) FILTER (WHERE churn IS NOT NULL)",
    )
    days_inactive = (
        "datediff(last_day, coalesce(last_active_date, longest_absent_since))"
    )
    return subscribers.selectExpr(
        "user_id",
        "coalesce(total_watch_seconds, 0) AS total_watch_seconds",
        "coalesce(session_count, 0) AS session_count",
        "coalesce(avg_completion_rate, 0) AS avg_completion_rate",
        f"coalesce({days_inactive}, {NEVER_ACTIVE_DAYS}) AS days_since_last_active",
        *CATEGORICAL_FEATURES,
        "churn",
    )


def stratified_split(
    features: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``is_test``, true for ``test_fraction`` of each class, rounded to the nearest user.

    Users are ordered by a seeded hash of their id, so the split is deterministic. The hash's
    leading bits divide each class into evenly sized buckets that are counted in parallel.
    """
    hashed = features.selectExpr(
        "*", f"xxhash64({seed:d}L, user_id) AS draw"
    ).selectExpr("*", f"shiftright(draw, {64 - SPLIT_BAND_BITS}) AS band")
    ranked = with_running_totals(
        hashed, ["draw", "user_id"], {"place": "1"}, within=["churn"]
    )
    return ranked.selectExpr(
        *features.columns, f"place <= round(place_total * {test_fraction}) AS is_test"
    )
