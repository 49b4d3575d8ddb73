"""Star schema definitions, and transformations from cleaned data to dimensions and facts."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from watchmill.functions.times import date_key
from watchmill.sources.schemas import (
    ADS,
    CONTENT,
    SUBSCRIPTIONS,
    SUPPORT,
    USERS,
    VIEWS,
    Source,
)
from watchmill.toolkit.frames import union_all, with_global_aggregates

TableReader = Callable[[str], DataFrame]
"""A function that reads a dimension or fact table by name."""


@dataclass(frozen=True)
class Dimension:
    """A dimension with one member per value of ``source_column`` in a cleaned source."""

    name: str
    surrogate_key: str
    business_key: str
    source: Source
    source_column: str
    attributes: tuple[str, ...] = ()


@dataclass(frozen=True)
class Fact:
    """A fact table with one row per cleaned ``source`` row and a date key from ``dated_by``."""

    name: str
    source: Source
    dimensions: tuple[Dimension, ...]
    dated_by: str
    date_key: str = "date_key"

    @property
    def business_key(self) -> str:
        return self.source.key


DIM_USER = Dimension(
    "dim_user",
    "user_key",
    "user_id",
    USERS,
    "user_id",
    ("subscription_type", "region", "device"),
)
DIM_CONTENT = Dimension(
    "dim_content",
    "content_key",
    "content_id",
    CONTENT,
    "content_id",
    ("genre", "language", "release_date", "duration_min"),
)
DIM_DEVICE = Dimension("dim_device", "device_key", "device_name", USERS, "device")
DIM_GEOGRAPHY = Dimension("dim_geography", "geography_key", "region", USERS, "region")
DIM_CAMPAIGN = Dimension(
    "dim_campaign", "campaign_key", "campaign_id", ADS, "campaign_id"
)
DIMENSIONS = (DIM_USER, DIM_DEVICE, DIM_GEOGRAPHY, DIM_CONTENT, DIM_CAMPAIGN)

FACT_VIEW = Fact(
    "fact_view",
    VIEWS,
    (DIM_USER, DIM_DEVICE, DIM_GEOGRAPHY, DIM_CONTENT),
    "event_timestamp",
)
FACT_AD = Fact(
    "fact_ad",
    ADS,
    (DIM_USER, DIM_GEOGRAPHY, DIM_CONTENT, DIM_CAMPAIGN),
    "event_timestamp",
)
FACT_SUBSCRIPTION = Fact(
    "fact_subscription",
    SUBSCRIPTIONS,
    (DIM_USER,),
    "start_date",
    date_key="start_date_key",
)
FACT_SUPPORT = Fact("fact_support", SUPPORT, (DIM_USER,), "created_at")
EVENT_FACTS = (FACT_VIEW, FACT_AD)
FACTS = (*EVENT_FACTS, FACT_SUBSCRIPTION, FACT_SUPPORT)


def get_dimensions(facts: Iterable[Fact]) -> list[Dimension]:
    referenced = {dimension for fact in facts for dimension in fact.dimensions}
    return [dimension for dimension in DIMENSIONS if dimension in referenced]


def members(dimension: Dimension, cleaned: DataFrame) -> DataFrame:
    """Extract the dimension members from a cleaned source, without surrogate keys."""
    business_key = f"{dimension.source_column} AS {dimension.business_key}"
    if dimension.source_column == dimension.source.key:
        return cleaned.selectExpr(business_key, *dimension.attributes, "source_file")
    return cleaned.selectExpr(business_key).distinct()


def assign_surrogate_keys(
    dimension: Dimension, new_members: DataFrame, existing: DataFrame | None
) -> DataFrame:
    """Assign each new member a surrogate key greater than all ``existing`` keys.

    Each partition uses its own ID range, which leaves gaps but avoids a sort.
    """
    key = dimension.surrogate_key
    if existing is None:
        return new_members.selectExpr(
            f"1 + monotonically_increasing_id() AS {key}", "*"
        )
    return with_global_aggregates(
        new_members, existing, highest=f"coalesce(max({key}), 0)"
    ).selectExpr(
        f"highest + 1 + monotonically_increasing_id() AS {key}", "* EXCEPT (highest)"
    )


def build_date_dimension(date_sources: Iterable[tuple[DataFrame, str]]) -> DataFrame:
    """Build the date dimension with one row per distinct input date; gaps are not filled.

    ``date_sources`` pairs each DataFrame with the name of its date or timestamp column.
    """
    dates = union_all(
        df.selectExpr(f"date({column}) AS full_date") for df, column in date_sources
    )
    distinct_dates = dates.distinct().filter("full_date IS NOT NULL")
    return distinct_dates.selectExpr(
        f"{date_key('full_date')} AS date_key",
        "full_date",
        "year(full_date) AS year",
        "quarter(full_date) AS quarter",
        "month(full_date) AS month",
        "date_format(full_date, 'MMMM') AS month_name",
        "day(full_date) AS day",
        "weekday(full_date) AS day_of_week",
        "date_format(full_date, 'EEEE') AS day_name",
        "weekday(full_date) >= 5 AS is_weekend",
    )


def build_key_lookups(
    dimensions: Iterable[Dimension], read: TableReader
) -> dict[str, DataFrame]:
    """Return a lookup of each dimension's keys and attributes, keyed by source join column.

    Device and region are user attributes, so the user dimension must be joined before them.
    """
    return {
        dimension.source_column: read(dimension.name).selectExpr(
            dimension.surrogate_key,
            f"{dimension.business_key} AS {dimension.source_column}",
            *dimension.attributes,
        )
        for dimension in dimensions
    }


def with_shuffle_join_hint(read: TableReader, dimension: Dimension) -> TableReader:
    """Wrap ``read`` to hint a shuffle hash join for ``dimension`` instead of a broadcast join.

    Spark chooses a broadcast by file size, which can be small even with millions of members.
    """
    return lambda name: (
        read(name).hint("shuffle_hash") if name == dimension.name else read(name)
    )


def with_date_key(fact: Fact, df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"{date_key(fact.dated_by)} AS {fact.date_key}")


def with_dimension_keys(fact: Fact, cleaned: DataFrame, read: TableReader) -> DataFrame:
    """Add the keys of all of a fact's dimensions to cleaned rows.

    Users are joined last, so that shuffle carries the other surrogate keys instead of longer IDs.
    """
    dimensions = sorted(
        fact.dimensions, key=lambda dimension: dimension.source == USERS
    )
    for join_key, lookup in build_key_lookups(
        dimensions, with_shuffle_join_hint(read, DIM_USER)
    ).items():
        cleaned = cleaned.join(lookup, join_key)
    return with_date_key(fact, cleaned)


def resolve_surrogate_keys(
    df: DataFrame, dimensions: Iterable[Dimension], read: TableReader
) -> DataFrame:
    """Join on surrogate keys to add business keys, plus attributes for the content dimension."""
    for dimension in dimensions:
        attributes = dimension.attributes if dimension == DIM_CONTENT else ()
        lookup = read(dimension.name).selectExpr(
            dimension.surrogate_key, dimension.business_key, *attributes
        )
        df = df.join(lookup, dimension.surrogate_key)
    return df


def flag_broken_references(fact: Fact, read: TableReader) -> DataFrame:
    """Flag each fact row as ``is_broken`` if a foreign key is missing from its dimension."""
    lookups = {
        fact.date_key: read("dim_date").selectExpr(f"date_key AS {fact.date_key}")
    }
    lookups |= {
        dimension.surrogate_key: read(dimension.name) for dimension in fact.dimensions
    }
    df = read(fact.name)
    for key, lookup in lookups.items():
        df = df.join(lookup.selectExpr(key, f"{key} AS known_{key}"), key, "left")
    all_keys_match = " AND ".join(f"{key} <=> known_{key}" for key in lookups)
    return df.selectExpr(fact.business_key, f"NOT ({all_keys_match}) AS is_broken")
