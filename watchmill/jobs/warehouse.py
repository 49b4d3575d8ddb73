"""Load cleaned rows into the star schema.

Loads are idempotent: only new business keys are inserted. The same code therefore handles initial
loads, incremental loads and recovery from a partially completed load.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from watchmill.functions.sql import literal
from watchmill.operators import screening, star
from watchmill.operators.cleaning import clean_without_orphan_check, with_source_file
from watchmill.operators.star import DIM_USER, DIMENSIONS, FACTS, Dimension, Fact
from watchmill.plans.landed import Landed
from watchmill.sources import catalog
from watchmill.sources.landing import Landing
from watchmill.sources.schemas import USERS
from watchmill.sources.store import Store
from watchmill.toolkit.frames import union_all
from watchmill.toolkit.scratch import materialize
from watchmill.toolkit.session import run_concurrently
from watchmill.toolkit.sieve import BloomFilter, should_use_bloom_filter

NewRows = dict[str, DataFrame]
"""Rows inserted by a load, keyed by table name."""


def load(store: Store, facts: Sequence[Fact] = FACTS) -> NewRows:
    """Load all six dimensions and then ``facts`` from the silver tables."""
    silver = {name: store.read(name) for name in catalog.SILVER}
    dimension_jobs = {
        dimension.name: partial(
            insert_members, store, dimension, silver[dimension.source.name]
        )
        for dimension in DIMENSIONS
    }
    fact_sources = {fact: silver[fact.source.name] for fact in FACTS}
    inserted = _run_concurrently(
        store, dimension_jobs | {"dim_date": partial(insert_days, store, fact_sources)}
    )
    fact_jobs = {
        fact.name: partial(insert_facts, store, fact, fact_sources[fact])
        for fact in facts
    }
    return inserted | _run_concurrently(store, fact_jobs)


def load_landed(
    landing: Landing, store: Store, facts: Sequence[Fact] = FACTS
) -> NewRows:
    """Load ``facts`` and their dimensions directly from the raw sources, bypassing silver.

    Events are written once instead of twice, and the dimension key lookups also drop orphan rows.
    The event dates are only known after those joins, so the date dimension is loaded last.
    """
    shared_dimensions = [
        dim for dim in star.get_dimensions(facts) if not dim.source.foreign_keys
    ]
    inserted, *new_fact_dfs = run_concurrently(
        store.spark,
        partial(load_landed_dimensions, landing, store, shared_dimensions),
        *(partial(_read_new_landed_rows, landing, store, fact) for fact in facts),
    )
    insert = partial(_insert_landed, landing, store)
    jobs = (
        partial(insert, fact, rows)
        for fact, rows in zip(facts, new_fact_dfs, strict=True)
    )
    for new_rows in run_concurrently(store.spark, *jobs):
        inserted |= new_rows
    return inserted | {
        "dim_date": insert_days(store, {fact: store.read(fact.name) for fact in facts})
    }


def load_landed_dimensions(
    landing: Landing, store: Store, dimensions: Sequence[Dimension] = DIMENSIONS
) -> NewRows:
    """Load ``dimensions`` directly from the raw sources."""
    landed = Landed(landing)
    cleaned = {
        dimension.source: landed.cleaned(dimension.source) for dimension in dimensions
    }
    # Materialize once so the user, device and region dimensions don't repeat the cleaning shuffle.
    if USERS in cleaned and should_use_bloom_filter(landing.visible(USERS).count()):
        cleaned[USERS] = materialize(cleaned[USERS])

    def load_dimension(dimension: Dimension) -> DataFrame:
        rows = with_source_file(dimension.source, cleaned[dimension.source])
        return insert_members(store, dimension, rows)

    return _run_concurrently(
        store,
        {
            dimension.name: partial(load_dimension, dimension)
            for dimension in dimensions
        },
    )


def insert_members(store: Store, dimension: Dimension, cleaned: DataFrame) -> DataFrame:
    """Assign surrogate keys to the new dimension members in ``cleaned`` and append them."""
    table = store.table(dimension.name)
    new_members = table.unseen(star.members(dimension, cleaned))
    return table.append(
        star.assign_surrogate_keys(
            dimension, new_members, table.read() if table.exists else None
        )
    )


def insert_days(store: Store, rows: Mapping[Fact, DataFrame]) -> DataFrame:
    """Insert the dates of the fact ``rows`` that are missing from the date dimension."""
    dates = star.build_date_dimension(
        (fact_df, fact.dated_by) for fact, fact_df in rows.items()
    )
    return store.table("dim_date").insert_unseen(dates)


def insert_facts(store: Store, fact: Fact, cleaned: DataFrame) -> DataFrame:
    """Insert new rows into the fact table, looking up dimension keys for those rows only."""
    return _append_facts(store, fact, store.table(fact.name).unseen(cleaned))


def describe(store: Store) -> DataFrame:
    """Return each table's row count, min and max business key, and broken-reference row count."""
    facts = {fact.name: star.flag_broken_references(fact, store.read) for fact in FACTS}
    return union_all(
        facts.get(name, store.read(name)).selectExpr(
            f"{literal(name)} AS table_name",
            "count(*) AS row_count",
            f"min(string({spec.key[0]})) AS min_key",
            f"max(string({spec.key[0]})) AS max_key",
            f"{'count_if(is_broken)' if name in facts else '0L'} AS broken_references",
        )
        for name, spec in catalog.WAREHOUSE.items()
    )


def _append_facts(store: Store, fact: Fact, unseen: DataFrame) -> DataFrame:
    null_message_cols = (
        "bigint(NULL) AS msg_no",
        "CAST(NULL AS TIMESTAMP_NTZ) AS received_at",
    )
    fact_df = star.with_dimension_keys(
        fact, unseen.selectExpr("*", *null_message_cols), store.read
    )
    return store.table(fact.name).append(fact_df)


def _read_new_landed_rows(landing: Landing, store: Store, fact: Fact) -> DataFrame:
    """Return valid rows not yet in the fact table, without checking user and title references."""
    source = fact.source
    table = store.table(fact.name)
    lines = landing.lines(fact.source)
    if table.is_large():
        rows = screening.find_new_rows(source, lines, table.read())
    else:
        rows = table.unseen(
            screening.usable_rows(source, lines, landing.visible(source).count())
        )
    return with_source_file(source, rows)


def _insert_landed(
    landing: Landing, store: Store, fact: Fact, unseen: DataFrame
) -> NewRows:
    """Load the dimensions inferred from the fact's own source (e.g. campaigns), then the fact."""
    inferred_dims = [
        dimension for dimension in fact.dimensions if dimension.source == fact.source
    ]
    inserted = {
        dimension.name: _insert_inferred_members(landing, store, dimension)
        for dimension in inferred_dims
    }
    return inserted | {fact.name: _append_facts(store, fact, unseen)}


def _insert_inferred_members(
    landing: Landing, store: Store, dimension: Dimension
) -> DataFrame:
    """Insert the dimension members referenced by cleaned events, including events already loaded.

    One valid event is enough to infer a member. For a large source, the frequent members are
    loaded first from a sample of keys. A second pass then cleans every key with a line that
    references a member still missing from the dimension.
    """
    source = dimension.source
    lines = landing.lines(dimension.source)

    def clean_and_insert(selected_lines: DataFrame) -> DataFrame:
        cleaned = clean_without_orphan_check(source, selected_lines)
        for key, parent_ids in Landed(landing).parents(source).items():
            is_user_key = key == DIM_USER.business_key
            cleaned = cleaned.join(
                parent_ids.hint("shuffle_hash") if is_user_key else parent_ids, key
            )
        return insert_members(store, dimension, cleaned)

    if not should_use_bloom_filter(landing.visible(source).count()):
        return clean_and_insert(lines)
    frequent_members = clean_and_insert(screening.sample_by_key(lines, source.key))
    member_expr = f"{dimension.source_column} AS {dimension.business_key}"
    member_refs = screening.parse_lines(source, lines).selectExpr(
        source.key, member_expr
    )
    remaining_keys = BloomFilter.of(
        store.table(dimension.name).unseen(member_refs).select(source.key)
    )
    return frequent_members.unionByName(
        clean_and_insert(remaining_keys.keep(lines, source.key))
    )


def _run_concurrently(
    store: Store, jobs: Mapping[str, Callable[[], DataFrame]]
) -> NewRows:
    return dict(zip(jobs, run_concurrently(store.spark, *jobs.values()), strict=True))
