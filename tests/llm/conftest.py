import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA


@pytest.fixture(scope="session")
def docs_of(frame):
    """Return a factory that builds a documents DataFrame from (doc_id, text) rows.

    Adds extra columns whose names collide with the operators' internal columns.
    """
    extra_columns = "size start length digest chunk score component_id shard slot span row whole".split()

    def build_docs(rows):
        docs_df = frame(DOCUMENT_SCHEMA, list(rows)).repartition(3)
        return docs_df.selectExpr(
            "*", *(f"'extra' AS {name}" for name in extra_columns)
        )

    return build_docs
