"""Queries that run each corpus operator with production settings on a data directory."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchmill.llm import settings
from watchmill.llm.decontamination import find_leaks
from watchmill.llm.jaccard import jaccard_components
from watchmill.llm.main_text import extract_main_text
from watchmill.llm.neighbours import build_index, search_index
from watchmill.llm.packing import split_into_pieces, place_pieces
from watchmill.llm.pii import fit_pii_model
from watchmill.llm.pii_candidates import HIGH_CONFIDENCE_RULES
from watchmill.llm.pii_examples import generate_synthetic_examples
from watchmill.llm.projection_forest import ForestSettings
from watchmill.llm.quality import fit_quality_model
from watchmill.llm.repeats import remove_repeats
from watchmill.llm.sharding import ROW_SIZE_EXPR, reshard, with_old_shard
from watchmill.llm.tables import TEXT_BYTES, read_table
from watchmill.llm.url_filter import classify_urls
from watchmill.toolkit.scratch import create_scratch_folder

NEAR_DUPLICATE_CLASSES_SQL = (
    Path(__file__).with_name("near_duplicate_classes.sql").read_text()
)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pieces with their token id checksums and packed sequence positions."""
    pieces = split_into_pieces(
        read_table(spark, data_dir, "documents"),
        settings.tokenizer_file(),
        settings.END_OF_DOCUMENT_ID,
        settings.SEQUENCE_TOKENS,
        by_word=True,
    )
    checksum_expr = "crc32(ids) AS ids_crc32"
    digests = pieces.selectExpr(
        "doc_id", "start", "length", checksum_expr, "doc_tokens"
    )
    return place_pieces(digests, settings.SEQUENCE_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").filter(
        f"NOT ({settings.HOLDOUT_CONDITION})"
    )
    score = fit_quality_model(docs, train_labels).score("text").alias("score")
    scored = docs.select(
        "doc_id", F.expr(settings.HOLDOUT_CONDITION).alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= settings.MIN_QUALITY).cast("int")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (document, benchmark item) pairs where the document contains an item's passage."""
    docs = read_table(spark, data_dir, "documents")
    return find_leaks(docs, read_table(spark, data_dir, "benchmark"))


def resharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to scratch shards of equal byte size and return their shard assignments."""
    docs = with_old_shard(read_table(spark, data_dir, "documents"))
    return reshard(
        docs, [1] * settings.NUM_SHARDS, f"{create_scratch_folder(spark)}/shards"
    ).selectExpr(
        "doc_id",
        f"{ROW_SIZE_EXPR} AS size",
        f"crc32({TEXT_BYTES}) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "old_shard",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and cluster at a Jaccard threshold of 0.75."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence ones."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    model = fit_pii_model(generate_synthetic_examples(spark))
    detections = model.find(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return detections.withColumnRenamed("spans", "found").selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(found, s -> s.certain AND s.kind = '{kind}'))) AS n_{kind}"
            for kind in HIGH_CONFIDENCE_RULES
        ),
        f"sha2({format_spans_sql('filter(found, s -> s.certain)')}, 256) AS base_sha256",
        f"{format_spans_sql('found')} AS spans",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal stats and output digest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule, verdict, and host trust and distrust scores."""
    return classify_urls(read_table(spark, data_dir, "pages"), settings.URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest other embeddings for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = build_index(vectors, ForestSettings(neighbours=settings.NUM_NEIGHBOURS))
    queries = vectors.filter(F.col("vec_id") % settings.QUERY_ID_STEP == 0)
    return search_index(index, queries, settings.NUM_NEIGHBOURS)
