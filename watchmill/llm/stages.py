"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes a session, the current documents, and the folder with the labels and benchmark
tables. All but the last preserve their input columns, regardless of name. Empty input produces
empty output, and null text is treated as empty but stays null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from watchmill.llm import settings
from watchmill.llm.decontamination import drop_contaminated
from watchmill.llm.jaccard import drop_near_duplicates
from watchmill.llm.packing import pack_documents
from watchmill.llm.pii import fit_pii_model
from watchmill.llm.pii_examples import generate_synthetic_examples
from watchmill.llm.quality import fit_quality_model
from watchmill.llm.tables import read_table
from watchmill.llm.workspace import materialize_for_application, workspace

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Each row is scored on its text alone."""
    labels = read_table(spark, folder, "labels").filter(
        f"NOT ({settings.HOLDOUT_CONDITION})"
    )
    return docs.filter(
        fit_quality_model(docs, labels).score("text") >= settings.MIN_QUALITY
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Drop rows with a null id."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop rows that contain a passage from a benchmark item."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Replace PII with a placeholder for its type, and update ``n_chars`` where the text changed."""
    return fit_pii_model(generate_synthetic_examples(spark)).redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a packed sequence."""
    packed_df = pack_documents(
        docs,
        settings.tokenizer_file(),
        settings.END_OF_DOCUMENT_ID,
        settings.SEQUENCE_TOKENS,
        by_word=True,
    )
    position_cols = ("doc_tokens", "sequence_id", "offset")
    return packed_df.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", *position_cols, "ids"
    )


def run_stages(spark: SparkSession, stages: Sequence[Stage], folder: str) -> DataFrame:
    """Run ``stages`` in order on the folder's documents, materializing each stage's output."""
    docs = read_table(spark, folder, "documents")
    with workspace(spark) as ws:
        for stage in stages[:-1]:
            docs = ws.store(stage(spark, docs, folder))
        return materialize_for_application(stages[-1](spark, docs, folder))
