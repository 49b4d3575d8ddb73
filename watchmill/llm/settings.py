"""Production settings shared by the queries and pipeline stages."""

import os

from watchmill.llm.url_filter import Rule

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 4096

MIN_QUALITY = 0.3
# Hold out the labels of 20% of the documents for evaluation.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"

NUM_SHARDS = 24
NUM_NEIGHBOURS = 20
QUERY_ID_STEP = 20

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def tokenizer_file() -> str:
    """Return the path to the production tokenizer under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
