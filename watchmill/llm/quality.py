"""A quality classifier: a small network over random-indexing word vectors pooled per document."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmill.llm.network import Network, fit_network
from watchmill.llm.tables import collect_as_numpy, sample_ids
from watchmill.llm.word_vectors import (
    POOLED_DIMENSIONS,
    POOLED_WEIGHTS,
    learn_word_vectors,
    pool_word_vectors,
)
from watchmill.toolkit.ranking import first_per_key


@dataclass(frozen=True)
class QualityModel:
    word_vectors: Broadcast
    network: Network

    def score(self, text_col: Column | str) -> Column:
        """Predict P(quality = 1) from the full text alone. Nulls are scored as empty text."""
        vectors, network = self.word_vectors, self.network

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                network.probabilities(pool_word_vectors(texts, vectors.value))
            )

        return quality_score(text_col)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> QualityModel:
    """Train word vectors on all of ``docs``, and the network on ``labels`` (doc_id, quality).

    The training set is a hash sample of at most ``max_examples`` labelled documents, deduplicated
    by id. Labels other than 0 and 1, or with no matching document, are ignored; conflicts resolve
    to 0. Unless both classes are present, every text gets the same score: the smoothed positive
    rate, or 0.5 if there are no labels.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(learn_word_vectors(docs))

    @F.arrow_udf("array<float>")
    def embed_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(pool_word_vectors(texts, vectors.value).astype(np.float32)),
            pa.list_(pa.float32()),
        )

    valid_labels = labels.select("doc_id", "quality").filter("quality IN (0, 1)")
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = valid_labels.join(
        sample_ids(valid_labels, "doc_id", max_examples), "doc_id"
    )
    sampled_labels = sampled_labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality")
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = examples.select(
        "doc_id", "quality", embed_texts("text").alias("features")
    )
    training_data = collect_as_numpy(
        first_per_key(examples, ["doc_id"], "features"), "doc_id"
    )
    features = training_data["features"].reshape(-1, POOLED_DIMENSIONS)
    network = fit_network(
        features, training_data["quality"].astype(float), POOLED_WEIGHTS
    )
    return QualityModel(vectors, network)
