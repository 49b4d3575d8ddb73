import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    replace_random_words,
)
from tests.llm.test_packing import encode_texts
from tests.support import arrow_table
from watchmill.llm import stages

FILTERS = (
    stages.keep_good_quality,
    stages.keep_one_of_each_class,
    stages.keep_uncontaminated,
    stages.redact_personal_data,
)
BENCHMARK_ITEM = generate_text(-1000, 30)
CLEAN_DOCS = {n: generate_text(n, 60 + n) for n in range(100)}
# The low-quality texts are deliberately corrupted, and the email address is synthetic.
LOW_QUALITY_DOCS = {
    n: generate_text(n, n - 40).replace(" ", "$$$ ") for n in range(100, 140)
}
INJECTED_DOCS = {
    200: CLEAN_DOCS[1],
    201: replace_random_words(CLEAN_DOCS[90], 0, 1),
    202: f"{generate_text(202, 80)} {BENCHMARK_ITEM}",
    203: f"{generate_text(203, 150)} jo@mail.example.com",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (
            DOCUMENT_SCHEMA,
            list((CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()),
        ),
        "labels": (
            "doc_id long, quality int",
            [(n, int(n in CLEAN_DOCS)) for n in range(130)],
        ),
        "benchmark": ("item_id long, text string", [(0, BENCHMARK_ITEM)]),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(arrow_table(schema, rows), path / f"{name}.parquet")
    return str(path)


def test_packed_output_reflects_all_filters_and_redactions(spark, folder):
    chunks = stages.run_stages(
        spark, [*FILTERS, stages.pack_sequences], folder
    ).collect()
    token_ids = {
        chunk.doc_id: np.frombuffer(chunk.ids, "<u4").tolist() for chunk in chunks
    }
    assert token_ids == encode_texts(
        CLEAN_DOCS | {203: f"{generate_text(203, 150)} [EMAIL]"}
    )


@pytest.mark.parametrize("stage", FILTERS)
def test_stages_preserve_edge_case_rows_and_extra_columns(
    spark, docs_of, folder, stage
):
    docs_df = docs_of(
        [*CLEAN_DOCS.items(), (300, generate_text(300, 30_000)), *EDGE_CASE_ROWS]
    )
    result_df = stage(spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes
    result_rows = set(result_df.collect())
    assert result_rows <= set(docs_df.collect()) and {
        row.doc_id for row in result_rows
    } >= {*CLEAN_DOCS, 300, 900, 901}
    assert stage(spark, docs_of([]), folder).collect() == []


def test_redaction_updates_n_chars(spark, frame, folder):
    docs_df = frame(DOCUMENT_SCHEMA, [(1, "é jo@mail.example.com", "en", "web", 21)])
    redacted_df = stages.redact_personal_data(spark, docs_df, folder)
    assert redacted_df.first() == (1, "é [EMAIL]", "en", "web", 9)
