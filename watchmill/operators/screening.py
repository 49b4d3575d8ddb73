"""Clean large sources using a Bloom filter to reduce shuffle volume.

An id-only scan finds duplicate keys and unknown users and titles. Only lines that may contain one
of those ids are then shuffled. The results are identical to those of ``cleaning``.
"""

from pyspark.sql import DataFrame

from watchmill.functions.sql import exprs, literal
from watchmill.operators import cleaning
from watchmill.operators.cleaning import ParentTables
from watchmill.sources.schemas import Source
from watchmill.toolkit.frames import union_all, filter_without_pushdown
from watchmill.toolkit.sieve import BloomFilter, should_use_bloom_filter

# Origin of a key: a previously loaded delivery, the existing table, or a new delivery.
LOADED, STORED, NEW = range(3)
# Sample one in this many keys up front. This affects shuffle volume only, never the results.
KEYS_PER_PROBE = 64


def deduplicate_and_flag_orphans(
    source: Source, lines: DataFrame, line_count: int, parents: ParentTables
) -> DataFrame:
    """Return the parsed first line per key with orphan flags, without broadcasting parent tables."""
    parents = {
        key: parent_df.select(key).hint("shuffle_hash")
        for key, parent_df in parents.items()
    }

    def deduplicate_and_flag(df: DataFrame) -> DataFrame:
        return cleaning.flag_orphans(
            source, cleaning.parse_and_deduplicate(source, df), parents
        )

    if not _should_screen(source, line_count):
        return deduplicate_and_flag(lines)
    suspect_df, passthrough_df = _split_suspect_lines(source, lines, parents)
    non_orphan_df = passthrough_df.selectExpr(
        "*", "false AS unknown_user", "false AS unknown_content"
    )
    return non_orphan_df.unionByName(deduplicate_and_flag(suspect_df))


def usable_rows(source: Source, lines: DataFrame, line_count: int) -> DataFrame:
    """Clean and deduplicate a source without validating its foreign keys."""
    if not _should_screen(source, line_count):
        return cleaning.clean_without_orphan_check(source, lines)
    suspect_df, passthrough_df = _split_suspect_lines(
        source, lines.filter(f"{source.key} IS NOT NULL"), {}
    )
    return _drop_null_timestamps(source, passthrough_df).unionByName(
        cleaning.clean_without_orphan_check(source, suspect_df)
    )


def find_new_rows(
    source: Source, lines: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the ``usable_rows`` whose key is not already in the large table ``existing_df``.

    Typically, keys from a loaded delivery are already stored and keys from a new one are unique.
    One scan of all keys finds the exceptions, and only those lines are deduplicated and
    anti-joined. This keeps most new events out of both the Bloom filter and the shuffle.
    """
    key = source.key
    lines = lines.filter(f"{key} IS NOT NULL")
    existing_df = existing_df.select(key)
    is_new = _in_new_delivery(lines, existing_df, key)
    key_occurrences = lines.selectExpr(
        key, f"IF({is_new}, {NEW}, {LOADED}) AS place"
    ).unionByName(existing_df.selectExpr(key, f"{STORED} AS place"))
    key_stats = key_occurrences.groupBy(key).agg(
        *exprs("max(place) AS place", "count(*) AS mentions")
    )
    suspect_keys = key_stats.filter(
        f"place = {LOADED} OR (place = {NEW} AND mentions > 1)"
    )
    bloom_filter = BloomFilter.of(suspect_keys.select(key))
    _, passthrough_df = bloom_filter.split(lines.filter(is_new), key)
    deduplicated_df = cleaning.clean_without_orphan_check(
        source, bloom_filter.keep(lines, key)
    ).join(bloom_filter.keep(existing_df, key).hint("merge"), key, "left_anti")
    return _drop_null_timestamps(
        source, parse_lines(source, passthrough_df)
    ).unionByName(deduplicated_df)


def sample_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sample by key hash, keeping all rows for the same subset of keys in every table."""
    return df.filter(f"xxhash64({key}) % {KEYS_PER_PROBE} = 0")


def parse_lines(source: Source, lines: DataFrame) -> DataFrame:
    """Clean the values of every line without deduplicating."""
    return cleaning.apply_value_rules(source, cleaning.trim_values(source, lines))


def _drop_null_timestamps(source: Source, df: DataFrame) -> DataFrame:
    time_column = source.time_column
    return (
        filter_without_pushdown(df, f"{time_column} IS NOT NULL") if time_column else df
    )


def _in_new_delivery(lines: DataFrame, existing_df: DataFrame, key: str) -> str:
    """Build a predicate matching delivery dates where most sampled keys are not in ``existing_df``."""
    existing_keys = (
        sample_by_key(existing_df, key)
        .selectExpr(key, "true AS is_stored")
        .hint("shuffle_hash")
    )
    sample_by_date = (
        sample_by_key(lines, key).join(existing_keys, key, "left").groupBy("landed_on")
    )
    new_deliveries = sample_by_date.agg(
        *exprs("2 * count(is_stored) < count(*) AS is_new")
    ).filter("is_new")
    new_dates = sorted(day for day, _ in new_deliveries.collect() if day)
    return (
        f"landed_on IN ({', '.join(map(literal, new_dates))})" if new_dates else "false"
    )


def _should_screen(source: Source, line_count: int) -> bool:
    """Return whether to pre-filter the source with a Bloom filter.

    Users and titles are always cleaned in full, as duration imputation needs the global median.
    """
    return bool(source.foreign_keys) and should_use_bloom_filter(line_count)


def _split_suspect_lines(
    source: Source, lines: DataFrame, parents: ParentTables
) -> tuple[DataFrame, DataFrame]:
    """Split lines into possible duplicates or orphans (unparsed) and all remaining rows (parsed)."""
    duplicate_keys = (
        lines.groupBy(source.key).count().filter("count > 1").select(source.key)
    )
    unknown_id_dfs = [
        lines.select(key).distinct().join(parents[key], key, "left_anti")
        for key in parents
    ]
    bloom_filter = BloomFilter.of(
        union_all(ids.toDF("id") for ids in (duplicate_keys, *unknown_id_dfs))
    )
    suspect_df, passthrough_df = bloom_filter.split(lines, source.key, *parents)
    return suspect_df, parse_lines(source, passthrough_df)
