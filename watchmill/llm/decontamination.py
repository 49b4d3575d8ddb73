"""Detect benchmark leakage in documents, including partial, case-insensitive and fuzzy matches.

The benchmark is broadcast in blocks of bounded size, and the corpus is scanned once per block
without a shuffle. See ``qgram_filter`` for the matching algorithm and the definition of a leak.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchmill.llm.arrays import slices_by_size
from watchmill.llm.qgram_filter import MatchRule, PassageIndex
from watchmill.llm.workspace import materialize_for_application
from watchmill.toolkit.frames import union_all

LEAK_FIELDS = ("item_id", "edits", "match_start", "match_end")
DEFAULT_RULE = MatchRule()
BLOCK_CHARS = 4_000_000
TEXT_BYTES_PER_STEP = 1 << 20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = DEFAULT_RULE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per document row and ``benchmark`` item (item_id, text) sharing a passage.

    ``edits`` is the edit distance of the closest passage, with ties going to the first.
    ``match_start`` and ``match_end`` are its approximate offsets in code points. Null and empty
    texts on either side never match. Benchmark rows are deduplicated.
    """
    return union_all(
        docs.select(
            "doc_id", F.inline(_build_leaks_column(docs.sparkSession, block, rule))
        )
        for block in _iter_benchmark_blocks(benchmark, block_chars)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = DEFAULT_RULE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_leaks`` would report, preserving all columns."""
    for block_index, block in enumerate(_iter_benchmark_blocks(benchmark, block_chars)):
        # Materialize between blocks so that no task holds two blocks in memory.
        remaining = materialize_for_application(docs) if block_index else docs
        docs = remaining.filter(
            F.size(_build_leaks_column(docs.sparkSession, block, rule)) == 0
        )
    return docs


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[tuple]]:
    """Yield benchmark items in blocks of at most ``block_chars`` characters.

    An oversized item gets its own block. An empty benchmark yields one empty block.
    """
    items = benchmark.selectExpr("bigint(item_id) AS item_id", "text").filter(
        "text <> ''"
    )
    block, num_chars = [], 0
    for item_id, text in items.distinct().toLocalIterator(prefetchPartitions=True):
        if block and num_chars + len(text) > block_chars:
            yield block
            block, num_chars = [], 0
        block.append((item_id, text))
        num_chars += len(text)
    yield block


def _build_leaks_column(
    spark: SparkSession, block: list[tuple], rule: MatchRule
) -> Column:
    """Build an array column of the closest match in ``text`` for each matching ``block`` item."""
    broadcast_items = spark.sparkContext.broadcast(block)

    @F.arrow_udf(f"array<struct<{', '.join(f'{name}: long' for name in LEAK_FIELDS)}>>")
    def match_items(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = PassageIndex([text for _, text in broadcast_items.value], rule)
        result_type = pa.list_(pa.struct(dict.fromkeys(LEAK_FIELDS, pa.int64())))
        for texts in batches:
            best_matches = [{} for _ in range(len(texts))]
            for row_slice in slices_by_size(texts, TEXT_BYTES_PER_STEP):
                for row, item, *match in index.matches(
                    texts[row_slice].fill_null("").to_pylist()
                ):
                    row_matches, leak = best_matches[row_slice.start + row], (
                        broadcast_items.value[item][0],
                        *match,
                    )
                    row_matches[item] = min(row_matches.get(item, leak), leak)
            yield pa.array(
                [list(row_matches.values()) for row_matches in best_matches],
                result_type,
            )

    return match_items("text")
