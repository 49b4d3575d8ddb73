"""Pack tokenized documents into training sequences with little padding.

A document is split only if it is longer than a sequence. A fixed-size histogram of piece lengths
is passed to a cutting-stock solver. The resulting patterns are converted to rank ranges, so each
piece is assigned to a sequence by its rank among the pieces of the same length.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.llm import cutting_stock
from watchmill.llm.arrays import lengths_to_offsets, concat_ranges, slices_by_size
from watchmill.llm.tables import deduplicate_by_id, create_broadcast_table
from watchmill.llm.tokenizing import TextEncoder, WordEncoder
from watchmill.llm.workspace import materialize_for_application
from watchmill.toolkit.ranking import with_running_totals

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"
ALLOCATION_SCHEMA = (
    "width int, first_rank long, end_rank long, per_sequence long, first_sequence long"
)
TEXT_BYTES_PER_STEP = 8 << 20
PIECES_PER_BAND = 50_000


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_tokens: int,
    by_word: bool = False,
) -> DataFrame:
    """Run ``split_into_pieces`` and then ``place_pieces``, shuffling the token ids only once."""
    pieces = materialize_for_application(
        split_into_pieces(docs, tokenizer_file, eos_id, max_tokens, by_word)
    )
    placements = place_pieces(pieces.select("doc_id", "start", "length"), max_tokens)
    return pieces.join(placements.drop("length"), ["doc_id", "start"])


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_tokens: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into pieces of at most ``max_tokens``.

    ``ids`` holds little-endian uint32 token ids; ``start`` is the piece's token offset in the
    document. A null or empty text yields one piece containing only ``eos_id``. Document ids are
    handled by ``deduplicate_by_id``. ``by_word`` is much faster, but only correct for tokenizers
    that drop whitespace.
    """
    definition = Path(tokenizer_file).read_text("utf-8")
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cache = broadcast_state.value
        if "encoder" not in cache:
            cache["encoder"] = (WordEncoder if by_word else TextEncoder)(
                cache["definition"]
            )
        for batch in batches:
            for row_slice in slices_by_size(batch["text"], TEXT_BYTES_PER_STEP):
                token_ids = cache["encoder"].encode(batch["text"][row_slice])
                yield _build_piece_batch(
                    batch["doc_id"][row_slice], token_ids, eos_id, max_tokens
                )

    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    texts = texts.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    return texts.mapInArrow(tokenize_and_split, PIECE_SCHEMA)


def place_pieces(
    pieces: DataFrame, max_tokens: int, num_length_bins: int = 512
) -> DataFrame:
    """Add contiguous, zero-based ``sequence_id`` and ``offset`` to pieces of at most ``max_tokens``.

    Lengths are rounded up to one of ``num_length_bins`` widths, which bounds the linear program's
    size and costs half a bin of padding per piece. Equal widths are ranked by ``doc_id`` and
    ``start`` within hash bands, so even a heavily skewed length is ranked across many tasks.
    """
    bin_size = math.ceil(max_tokens / num_length_bins)
    capacity = max_tokens // bin_size
    binned = materialize_for_application(
        pieces.drop("sequence_id", "offset").selectExpr(
            f"int(least(ceil(length / {bin_size}), {capacity})) AS width",
            "struct(*) AS piece",
        )
    )
    histogram = sorted(binned.groupBy("width").count().collect())
    widths, demand = np.array(histogram, np.int64).reshape(-1, 2).T
    plan = cutting_stock.solve(widths, demand, capacity)
    allocations = create_broadcast_table(
        pieces.sparkSession, ALLOCATION_SCHEMA, list(_iter_allocations(widths, plan))
    )

    num_bands = int(demand.sum()) // PIECES_PER_BAND + 1
    banded = binned.withColumn(
        "band", F.pmod(F.xxhash64("piece.doc_id", "piece.start"), num_bands)
    )
    ranked = with_running_totals(
        banded, ["piece.doc_id", "piece.start"], {"rank": "1"}, ["width"]
    )
    assigned = (
        ranked.join(allocations, "width")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        )
    )
    cumulative_length = "sum(piece.length) OVER (PARTITION BY sequence_id ORDER BY piece.doc_id, piece.start)"
    return assigned.selectExpr(
        "piece.*", "sequence_id", f"{cumulative_length} - piece.length AS offset"
    )


def assemble_sequences(
    placed_pieces: DataFrame, max_tokens: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``n_tokens`` and piece ``offsets``.

    ``ids`` is padded to ``max_tokens`` unless ``n_tokens`` is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = placed_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = f"IF(bit_count(n_tokens) = 1, 0, int({max_tokens:d} - n_tokens))"
    padding = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {pad_length}))"
    content = "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more))"
    return sequences.selectExpr(
        "sequence_id",
        f"concat({content}, {padding}) AS ids",
        "n_tokens",
        "pieces.offset AS offsets",
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: pa.Array, eos_id: int, max_tokens: int
) -> pa.RecordBatch:
    token_counts = token_ids.value_lengths().to_numpy()
    flat_ids = np.insert(
        token_ids.flatten().to_numpy(), token_counts.cumsum(), eos_id
    ).astype("<u4")
    piece_counts = token_counts // max_tokens + 1
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    doc_tokens = token_counts[doc_indices] + 1
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * max_tokens
    lengths = np.minimum(doc_tokens - starts, max_tokens)
    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(lengths)),
        pa.py_buffer(flat_ids),
    ]
    packed_ids = pa.Array.from_buffers(
        pa.large_binary(), len(doc_indices), buffers
    ).cast(pa.binary())
    return pa.record_batch(
        [doc_ids.take(doc_indices), starts, lengths, packed_ids, doc_tokens],
        ["doc_id", "start", "length", "ids", "doc_tokens"],
    )


def _iter_allocations(
    widths: np.ndarray, plan: list[tuple[np.ndarray, int]]
) -> Iterator[tuple]:
    """Yield ``ALLOCATION_SCHEMA`` rows that map each width's rank ranges to a pattern's sequences."""
    next_rank = [1] * len(widths)
    first_sequence = 0
    for pattern, num_sequences in plan:
        for width_index in np.flatnonzero(pattern):
            first_rank = next_rank[width_index]
            per_sequence = int(pattern[width_index])
            next_rank[width_index] += per_sequence * num_sequences
            yield int(widths[width_index]), first_rank, next_rank[
                width_index
            ], per_sequence, first_sequence
        first_sequence += num_sequences
