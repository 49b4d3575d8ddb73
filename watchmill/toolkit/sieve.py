"""A Bloom filter for pre-filtering a large table by a set of ids without shuffling the table."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.functions.sql import exprs
from watchmill.toolkit.scratch import materialize

# Below this row count, shuffling the table is faster than building a Bloom filter.
MIN_ROWS = 500_000
# The false positive rate is about 3%, and rises once the filter reaches its 16 MB limit.
IDS_PER_WORD = 8
BITS_PER_ID = 4
MIN_WORDS = 2**12
MAX_WORDS = 2**21

# The low bits of an id's hash select its bit positions, six bits each; the rest select its word.
ID_BITMASK = " | ".join(
    f"shiftleft(1L, int(shiftright(id_hash, {6 * i}) & 63))" for i in range(BITS_PER_ID)
)
MIGHT_CONTAIN = f"(({ID_BITMASK}) & ~coalesce(word_bits, 0L)) = 0"


def should_use_bloom_filter(row_count: int) -> bool:
    return row_count >= MIN_ROWS


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as a DataFrame of 64-bit words, always small enough to broadcast.

    It matches every id it was built from, including null, but can return false positives. Use it
    only to select candidate rows for an exact check.
    """

    words: DataFrame
    size: int
    is_empty: bool

    @classmethod
    def of(cls, ids: DataFrame, at_most: int | None = None) -> Self:
        """Build a filter from the single column of ``ids``, counting them unless ``at_most`` is set."""
        ids = ids.toDF("id")
        if at_most is None:
            ids = materialize(ids)
            at_most = ids.count()
        size = min(max(at_most // IDS_PER_WORD, MIN_WORDS), MAX_WORDS)
        by_word = _with_id_hash(ids, "id").groupBy(
            *exprs(f"{_word_index_expr(size)} AS word_no")
        )
        words = by_word.agg(*exprs(f"bit_or({ID_BITMASK}) AS word_bits"))
        return cls(F.broadcast(words), size, is_empty=not at_most)

    def keep(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` value might be in the filter."""
        if self.is_empty:
            return df.limit(0)
        join_condition = F.expr(
            f"word_no = {_word_index_expr(self.size)} AND {MIGHT_CONTAIN}"
        )
        return (
            _with_id_hash(df, column)
            .join(self.words, join_condition, "left_semi")
            .drop("id_hash")
        )

    def split(self, df: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows where any of ``columns`` might be in the filter, and the rest."""
        flagged = self.mark(df, *columns)
        return flagged.filter("passes").drop("passes"), flagged.filter(
            "NOT passes"
        ).drop("passes")

    def mark(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add a ``passes`` flag that is true when any of ``columns`` might be in the filter."""
        flagged = df.selectExpr("*", "false AS passes")
        join_condition = F.expr(f"word_no = {_word_index_expr(self.size)}")
        for column in columns:
            joined = _with_id_hash(flagged, column).join(
                self.words, join_condition, "left"
            )
            flagged = joined.selectExpr(
                "* EXCEPT (id_hash, word_no, word_bits, passes)",
                f"passes OR {MIGHT_CONTAIN} AS passes",
            )
        return flagged


def _with_id_hash(df: DataFrame, column: str) -> DataFrame:
    """Add ``id_hash``, casting to string so that equal numbers of different types hash the same."""
    return df.selectExpr("*", f"xxhash64(string({column})) AS id_hash")


def _word_index_expr(size: int) -> str:
    return f"shiftrightunsigned(id_hash, {6 * BITS_PER_ID}) % {size:d}"
