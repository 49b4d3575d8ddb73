"""Queries for cleaned sources and cleaning audit reports."""

from pyspark.sql import DataFrame, SparkSession

from watchmill.jobs.silver import clean_sources
from watchmill.operators import cleaning, cleaning_audit
from watchmill.plans.landed import Landed
from watchmill.sources.csv_files import ExportedCsvLanding, export_csv
from watchmill.sources.landing import Landing
from watchmill.sources.schemas import ADS, CONTENT, SOURCES, SUPPORT, VIEWS
from watchmill.sources.store import Store
from watchmill.toolkit.frames import union_all
from watchmill.toolkit.scratch import create_scratch_folder
from watchmill.toolkit.session import map_concurrently


def bronze_read(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the six sources through CSV files with headers and profile each column."""
    landing = Landing(spark, folder)
    csv_folder = create_scratch_folder(spark)
    map_concurrently(
        spark, lambda source: export_csv(landing, source, csv_folder), SOURCES
    )
    csv_landing = ExportedCsvLanding(spark, csv_folder)
    return union_all(
        cleaning_audit.profile_columns(source, csv_landing.lines(source))
        for source in SOURCES
    )


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Write all six cleaned tables and report how many rows each rule dropped per table."""
    return clean_sources(Landing(spark, folder), Store.temporary(spark)).drop(
        "reported_at"
    )


def clean_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's first record, with subscription type, region and device normalized."""
    return Landed.at(spark, folder).users


def clean_content(spark: SparkSession, folder: str) -> DataFrame:
    """Return each title's first record, with release date parsed and missing duration imputed."""
    return Landed.at(spark, folder).cleaned(CONTENT)


def clean_views(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate views, drop orphans and invalid timestamps, and null implausible watch time."""
    return Landed.at(spark, folder).cleaned(VIEWS)


def clean_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate ad events, drop orphans and invalid timestamps; a click implies an impression."""
    return Landed.at(spark, folder).cleaned(ADS)


def clean_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each subscription's first record for known users, with plan and status normalized."""
    return Landed.at(spark, folder).subscriptions


def clean_support(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated support tickets that have a known user and a valid timestamp."""
    return Landed.at(spark, folder).cleaned(SUPPORT)


def cleaning_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that needed each type of value repair."""
    return Landed.at(spark, folder).audit(
        cleaning_audit.count_repairs, cleaning_audit.REPAIRS
    )


def cleaning_dropped_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return every dropped raw row with its drop reason, to reconcile raw and cleaned tables."""
    return Landed.at(spark, folder).audit(cleaning_audit.dropped_lines, SOURCES)


def raw_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report data quality issues in each daily batch of views and ads, before any cleaning."""
    return Landed.at(spark, folder).audit(cleaning_audit.delivery_quality, (VIEWS, ADS))


def approx_duration_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Return title durations, imputing missing or invalid values with the approximate median."""
    raw_content = Landing(spark, folder).lines(CONTENT).filter("content_id IS NOT NULL")
    return cleaning.parse_and_deduplicate(
        CONTENT, raw_content, approximate_median=True
    ).selectExpr(
        "content_id",
        "duration_imputed",
        "IF(duration_imputed, NULL, duration_min) AS own_duration_min",
        "duration_min",
    )
