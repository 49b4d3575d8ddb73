"""Clean the raw sources and write the silver tables."""

from functools import partial

from pyspark.sql import DataFrame, Observation

from watchmill.functions.sql import exprs
from watchmill.operators.cleaning import with_source_file
from watchmill.operators.screening import deduplicate_and_flag_orphans
from watchmill.sources.landing import Landing
from watchmill.sources.schemas import PARENT_SOURCES, SOURCES, Source
from watchmill.sources.store import Store
from watchmill.toolkit.frames import create_small_df
from watchmill.toolkit.session import map_concurrently


def clean_sources(landing: Landing, store: Store) -> DataFrame:
    """Overwrite the six silver tables and the report of how many rows each rule dropped.

    Users and titles are written first, as the other sources' foreign keys are checked against them.
    """
    write_source = partial(_write_and_count, landing, store)
    child_sources = [source for source in SOURCES if source.foreign_keys]
    report_rows = map_concurrently(store.spark, write_source, PARENT_SOURCES.values())
    report_rows += map_concurrently(store.spark, write_source, child_sources)
    return store.replace("cleaning_report", create_small_df(store.spark, report_rows))


def _write_and_count(landing: Landing, store: Store, source: Source) -> dict:
    """Write one silver table and return its row for the cleaning report.

    Per-rule counts are observed in the write stage, so rows are cleaned only once and retried
    tasks are not double-counted.
    """
    raw_df = landing.lines(source)
    raw_count = landing.visible(source).count()
    parent_dfs = {
        key: store.read(PARENT_SOURCES[key].name) for key in source.foreign_keys
    }
    has_key = f"{source.key} IS NOT NULL"
    has_valid_keys = f"{has_key} AND NOT unknown_user AND NOT unknown_content"
    has_valid_time = (
        f"{source.time_column} IS NOT NULL" if source.time_column else "true"
    )
    observation = Observation()
    deduplicated_df = deduplicate_and_flag_orphans(
        source, raw_df, raw_count, parent_dfs
    ).observe(
        observation,
        *exprs(
            "count(*) AS first_lines",
            f"count_if(NOT {has_key}) AS missing_key_rows",
            f"count_if({has_key} AND unknown_user) AS unknown_user_rows",
            f"count_if({has_key} AND unknown_content) AS unknown_content_rows",
            f"count_if({has_valid_keys} AND NOT {has_valid_time}) AS bad_time_rows",
        ),
    )
    valid_df = with_source_file(
        source, deduplicated_df.filter(f"{has_valid_keys} AND {has_valid_time}")
    )
    clean_count = store.replace(source.name, valid_df).count()
    counts = dict(observation.get, raw_rows=raw_count, clean_rows=clean_count)
    return counts | {
        "table_name": source.name,
        "duplicate_rows": raw_count - counts["first_lines"],
    }
