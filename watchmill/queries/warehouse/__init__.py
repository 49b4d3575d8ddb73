"""Queries for full and incremental loads of the star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchmill.jobs import warehouse
from watchmill.jobs.histories import merge_by_month
from watchmill.jobs.silver import clean_sources
from watchmill.operators import histories, star
from watchmill.operators.star import DIM_CONTENT, DIMENSIONS, Fact
from watchmill.plans.landed import Landed
from watchmill.plans.stored import read_fact
from watchmill.queries.defaults import FIRST_RUN
from watchmill.sources.landing import Landing
from watchmill.sources.schemas import SUBSCRIPTIONS
from watchmill.sources.store import Store
from watchmill.toolkit.frames import row_counts, union_all

# Output columns per fact after joining dimensions, placed between the business key and source_file.
RESOLVED_COLUMNS = {
    star.FACT_VIEW: (
        "user_id",
        "content_id",
        "device_name",
        "region",
        "date_key",
        "event_timestamp",
        "event_type",
        "watch_seconds",
    ),
    star.FACT_AD: (
        "user_id",
        "content_id",
        "campaign_id",
        "region",
        "date_key",
        "event_timestamp",
        "impression",
        "click",
    ),
    star.FACT_SUBSCRIPTION: ("user_id", "start_date_key", "plan", "status"),
    star.FACT_SUPPORT: ("user_id", "date_key", "created_at", "issue_type"),
}


def warehouse_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load an empty warehouse and summarize its six dimension and four fact tables."""
    store = Store.temporary(spark)
    _clean_and_load(Landing(spark, folder), store)
    return warehouse.describe(store)


def warehouse_refresh(
    spark: SparkSession, folder: str, first_run: date = FIRST_RUN
) -> DataFrame:
    """Count the rows inserted by an initial load, an incremental refresh and an identical rerun."""
    landing = Landing(spark, folder)
    store = Store.temporary(spark)
    runs = [
        _clean_and_load(zone, store)
        for zone in (landing.before(first_run), landing, landing)
    ]
    counts = union_all(
        row_counts(inserted).selectExpr("*", f"{run_no} AS run_no")
        for run_no, inserted in enumerate(runs, 1)
    )
    return counts.selectExpr(
        "run_no",
        "table_name",
        "row_count AS inserted_rows",
        "sum(row_count) OVER (PARTITION BY table_name ORDER BY run_no) AS total_rows",
    )


def surrogate_keys(
    spark: SparkSession, folder: str, first_run: date = FIRST_RUN
) -> DataFrame:
    """Load the dimensions twice and return each member's surrogate key after each run."""
    landing = Landing(spark, folder)
    store = Store.temporary(spark)

    def load_and_read_keys(zone: Landing, key_alias: str) -> DataFrame:
        warehouse.load_landed_dimensions(zone, store)
        return union_all(
            store.read(dimension.name).selectExpr(
                f"'{dimension.name}' AS dimension",
                f"{dimension.business_key} AS business_key",
                f"{dimension.surrogate_key} AS {key_alias}",
            )
            for dimension in DIMENSIONS
        )

    initial_keys = load_and_read_keys(landing.before(first_run), "key_after_first_run")
    current_keys = load_and_read_keys(landing, "surrogate_key")
    return current_keys.join(
        initial_keys, ["dimension", "business_key"], "left"
    ).selectExpr(
        "dimension",
        "business_key",
        "IF(key_after_first_run IS NULL, 2, 1) AS first_run",
        "surrogate_key",
        "key_after_first_run",
    )


def dim_content_refresh(
    spark: SparkSession, folder: str, first_run: date = FIRST_RUN
) -> DataFrame:
    """Load the content dimension twice, inserting new titles without updating existing rows."""
    landing = Landing(spark, folder)
    store = Store.temporary(spark)
    return union_all(
        warehouse.load_landed_dimensions(zone, store, [DIM_CONTENT])[
            DIM_CONTENT.name
        ].selectExpr(
            "content_id",
            *DIM_CONTENT.attributes,
            "source_file",
            f"{run_no} AS loaded_in_run",
        )
        for run_no, zone in enumerate((landing.before(first_run), landing), 1)
    )


def dim_user(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user dimension with the user, device and region surrogate keys used by facts."""
    store = Store.temporary(spark)
    dimensions = (star.DIM_USER, star.DIM_DEVICE, star.DIM_GEOGRAPHY)
    warehouse.load_landed_dimensions(Landing(spark, folder), store, dimensions)
    lookups = star.build_key_lookups(dimensions, store.read)
    users = (
        lookups["user_id"]
        .join(lookups["device"], "device")
        .join(lookups["region"], "region")
    )
    key_cols = (dimension.surrogate_key for dimension in dimensions)
    return users.selectExpr("user_id", *star.DIM_USER.attributes, *key_cols)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return calendar attributes for every date referenced by a fact."""
    landed = Landed.at(spark, folder)
    return star.build_date_dimension(
        (landed.cleaned(fact.source), fact.dated_by) for fact in star.FACTS
    )


def fact_view(spark: SparkSession, folder: str) -> DataFrame:
    """Load the view fact table and resolve each event's user, title, device, region and date."""
    return _load_fact(Landing(spark, folder), star.FACT_VIEW)


def fact_ad(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ad fact table and resolve each event's user, title, campaign, region and date."""
    return _load_fact(Landing(spark, folder), star.FACT_AD)


def fact_subscription(spark: SparkSession, folder: str) -> DataFrame:
    """Load the subscription fact table and resolve users, keeping rows with no start date."""
    return _load_fact(Landing(spark, folder), star.FACT_SUBSCRIPTION)


def build_fact_support(spark: SparkSession, folder: str) -> DataFrame:
    """Load the support fact table and resolve each ticket's user and date."""
    return _load_fact(Landing(spark, folder), star.FACT_SUPPORT)


def subscription_status_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return each subscription's latest status, which the insert-only fact table does not track."""
    landed = Landed.at(spark, folder)
    updates = histories.clean_status_updates(landed.landing.lines(SUBSCRIPTIONS))
    history = merge_by_month(
        Store.temporary(spark), histories.SUBSCRIPTION_HISTORY, updates
    )
    return histories.get_current_subscriptions(history, landed.users)


def _clean_and_load(landing: Landing, store: Store) -> warehouse.NewRows:
    clean_sources(landing, store)
    return warehouse.load(store)


def _load_fact(landing: Landing, fact: Fact) -> DataFrame:
    store = Store.temporary(landing.spark)
    warehouse.load_landed(landing, store, [fact])
    resolved = read_fact(store, fact, *fact.dimensions)
    return resolved.selectExpr(
        fact.business_key, *RESOLVED_COLUMNS[fact], "source_file"
    )
