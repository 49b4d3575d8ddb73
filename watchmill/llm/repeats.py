"""Exact substring deduplication across a corpus, using suffix arrays.

A suffix array of the whole corpus won't fit on one machine. Texts are therefore split into segments
that co-locate equal windows (see ``segments``), and initially only their hashes are shuffled:

- a segment with a unique anchor has no duplicates and is skipped;
- among identical segments, only the earliest is processed further; the rest are full duplicates;
- distinct segments that share an anchor are fetched and indexed in one suffix array;
- if that group is too large, it is regrouped by individual window, each being its own anchor.

To limit skew, a hot anchor gets one row per batch of texts rather than one per text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.llm.arrays import merge_intervals, find_runs
from watchmill.llm.segments import (
    SEGMENT_SCHEMA,
    SPAN_SCHEMA,
    split_into_segments,
    find_repeated_windows,
)
from watchmill.llm.tables import TEXT_BYTES, deduplicate_by_id
from watchmill.llm.workspace import materialize_for_application, workspace
from watchmill.toolkit.frames import union_all

WINDOWS_PER_PIECE = 1 << 20
BYTES_PER_SORT = 1 << 20
DEDUPLICATED_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, group_segments: int = 64
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` substring that also starts earlier in the corpus.

    Earlier means a smaller id, or the same id and a smaller offset. Substrings may overlap, never
    span documents, and are matched against the original input. Returns each document's UTF-8 size
    (``n_bytes``), its maximal ``removed`` spans, and its ``kept`` bytes, which may end
    mid-character. Null text is treated as empty. Ids are handled by ``deduplicate_by_id``.
    ``group_segments`` caps the segments per suffix array and doesn't affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    texts = texts.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_BYTES} AS text")
    spans = _find_repeated_spans(texts, min_bytes, group_segments)
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _remove_spans, DEDUPLICATED_SCHEMA
    )


def _find_repeated_spans(
    texts: DataFrame, window_size: int, group_segments: int
) -> DataFrame:
    """Return the ``starts`` and ``ends`` of duplicate spans for each document that has any."""
    pieces = (
        texts.filter(f"length(text) >= {window_size:d}")
        .selectExpr(
            "*",
            f"explode(sequence(0L, length(text) - {window_size:d}, {WINDOWS_PER_PIECE})) AS start",
        )
        .selectExpr(
            "doc_id",
            "start",
            f"substring(text, start + 1, {WINDOWS_PER_PIECE + window_size - 1:d}) AS content",
        )
    )
    with workspace(texts.sparkSession) as work:
        segments = work.store(
            _find_candidate_segments(
                pieces, window_size, -(-window_size // 4), group_segments
            )
        )
        distinct_segments = work.store(
            _with_content(segments.filter("NOT is_copy"), texts)
        )
        is_hot_anchor = F.col("rivals") > group_segments
        hot_windows = _find_candidate_segments(
            distinct_segments.filter(is_hot_anchor),
            window_size,
            window_size,
            group_segments,
        )
        duplicate_dfs = (
            segments.filter("is_copy"),
            _find_repeats_by_suffix_sort(
                distinct_segments.filter(~is_hot_anchor), window_size
            ),
            hot_windows.filter("is_copy"),
        )
        spans = union_all(
            df.select("doc_id", "start", "length") for df in duplicate_dfs
        )
        starts = F.collect_list("start")
        ends = F.collect_list(F.expr("start + length"))
        return materialize_for_application(
            spans.groupBy("doc_id").agg(starts.alias("starts"), ends.alias("ends"))
        )


def _find_candidate_segments(
    pieces: DataFrame, window_size: int, anchor: int, max_group_size: int
) -> DataFrame:
    """Return segments that duplicate an earlier one or share an anchor with a different segment."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            split_into_segments(batch, window_size, anchor, max_group_size)
            for batch in batches
            if len(batch)
        )

    segments = pieces.select("doc_id", "start", "content").mapInArrow(
        split_batches, SEGMENT_SCHEMA
    )
    prev_digest_expr = (
        "lag(digest) OVER (PARTITION BY anchor ORDER BY digest, doc_id, start)"
    )
    is_duplicate_expr = f"digest IS NULL OR digest <=> {prev_digest_expr} AS is_copy"
    group_size_expr = "sum(weight - int(is_copy)) OVER (PARTITION BY anchor) AS rivals"
    return (
        segments.selectExpr("* EXCEPT (digest)", is_duplicate_expr)
        .selectExpr("* EXCEPT (weight)", group_size_expr)
        .filter("is_copy OR rivals > 1")
    )


def _with_content(segments: DataFrame, texts: DataFrame) -> DataFrame:
    segment_list = F.collect_list(
        F.struct("anchor", "rivals", "start", "length")
    ).alias("wanted")
    joined = segments.groupBy("doc_id").agg(segment_list).join(texts, "doc_id")
    return joined.selectExpr("doc_id", "text", "inline(wanted)").selectExpr(
        "anchor",
        "rivals",
        "doc_id",
        "start",
        "substring(text, start + 1, length) AS content",
    )


def _find_repeats_by_suffix_sort(segments: DataFrame, window_size: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = pa.concat_batches([buffer, batch]) if buffer else batch
            # Keep the last anchor group buffered, as it may continue in the next batch.
            last_group_start = find_runs(buffer["anchor"].to_numpy())[0][-1]
            if last_group_start and buffer.nbytes >= BYTES_PER_SORT:
                yield find_repeated_windows(buffer[:last_group_start], window_size)
                buffer = buffer[last_group_start:]
        if buffer:
            yield find_repeated_windows(buffer, window_size)

    # Batch similar-sized groups together, as the largest determines the number of sort iterations.
    sort_cols = ("rivals", "anchor", "doc_id", "start")
    partitioned = segments.repartition("anchor").sortWithinPartitions(*sort_cols)
    return partitioned.mapInArrow(search_partition, SPAN_SCHEMA)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_list_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in batches:
        texts = batch["text"].to_pylist()
        sizes = [len(text) for text in texts]
        removed_spans = [[] for _ in texts]
        for row in np.flatnonzero(batch["starts"].is_valid()):
            spans = (batch[name][row].values.to_numpy() for name in ("starts", "ends"))
            starts, ends = (endpoints.tolist() for endpoints in merge_intervals(*spans))
            gaps = zip([0, *ends], [*starts, sizes[row]], strict=True)
            texts[row] = b"".join(texts[row][start:end] for start, end in gaps)
            removed_spans[row] = list(zip(starts, ends, strict=True))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(sizes, pa.int64()),
                "removed": pa.array(removed_spans, span_list_type),
                "kept": pa.array(texts, pa.binary()),
            }
        )
