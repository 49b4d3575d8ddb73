"""Approximate nearest-neighbour search by inner product, using random-projection forests.

Vectors are hash-partitioned by id into shards of bounded size, so dense clusters can't cause task
skew, and one forest is built per shard. Each block of queries is run against every shard, and the
per-shard results are then merged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.llm.projection_forest import Forest, ForestSettings, build_forest
from watchmill.llm.tables import deduplicate_by_id
from watchmill.llm.workspace import materialize_for_application
from watchmill.toolkit.ranking import top_per_key

DEFAULT_SETTINGS = ForestSettings()
QUERIES_PER_BLOCK = 500


def build_index(
    vectors: DataFrame, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Index ``vectors`` (vec_id, embedding), building one ``forest`` per shard and dimension.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are skipped. Ids are
    handled by ``deduplicate_by_id``. The index is a plain table that can be saved and reused.
    """

    def build_shard_forest(key: tuple, table: pa.Table) -> pa.Table:
        matrix = (
            table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        forest = build_forest(table["vec_id"].to_numpy(), matrix, settings)
        return pa.table(
            {"shard": [key[0]], "dimension": [key[1]], "forest": [forest.to_bytes()]}
        )

    sharded = _assign_hash_groups(vectors, "shard", settings.shard_rows)
    schema = "shard long, dimension int, forest binary"
    return materialize_for_application(
        sharded.groupBy("shard", "dimension").applyInArrow(build_shard_forest, schema)
    )


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest neighbours of each row of ``queries`` (vec_id, embedding).

    The output columns are query_id, rank, vec_id and ``score``, the exact inner product in double
    precision; ties go to the smaller id. Results exclude the query's own id and vectors of another
    dimension. Invalid queries produce no rows.
    """

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for serialized_forest, block in zip(
                batch["forest"], batch["queries"], strict=True
            ):
                yield _search_forest(
                    Forest.from_bytes(serialized_forest.as_py()), block.values, k
                )

    blocks = _assign_hash_groups(queries, "block", QUERIES_PER_BLOCK).groupBy(
        "block", "dimension"
    )
    blocks = blocks.agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("queries")
    )
    max_shard = index.agg(F.max("shard")).first()[0] or 0
    replicated_blocks = blocks.withColumn(
        "shard", F.expr(f"explode(sequence(0L, {max_shard:d}L))")
    )
    pairs = replicated_blocks.join(index.hint("merge"), ["shard", "dimension"]).select(
        "forest", "queries"
    )
    shard_results = pairs.mapInArrow(
        search_batches, "query_id long, vec_id long, score double"
    )
    ranked = top_per_key(shard_results, ["query_id"], "score DESC, vec_id", k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _assign_hash_groups(
    vectors: DataFrame, group_col: str, rows_per_group: int
) -> DataFrame:
    """Return the valid vectors with their ``dimension`` and their id's hash bucket as ``group_col``."""
    df = deduplicate_by_id(vectors.select("vec_id", "embedding"), "vec_id", "embedding")
    num_groups = df.count() // rows_per_group + 1
    df = df.selectExpr(
        "bigint(vec_id) AS vec_id",
        "CAST(embedding AS ARRAY<DOUBLE>) AS embedding",
        "size(embedding) AS dimension",
        f"pmod(xxhash64(bigint(vec_id)), {num_groups:d}) AS {group_col}",
    )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return df.filter(f"{is_finite} AND exists(embedding, x -> x <> 0)")


def _search_forest(forest: Forest, queries: pa.StructArray, k: int) -> pa.RecordBatch:
    query_ids, embeddings = queries.flatten()
    query_ids = query_ids.to_numpy()
    matrix = embeddings.flatten().to_numpy().reshape(len(queries), -1)
    results = [
        forest.search(*query, k) for query in zip(matrix, query_ids, strict=True)
    ]
    ids, scores = zip(*results, strict=True)
    return pa.record_batch(
        {
            "query_id": query_ids.repeat([len(neighbour_ids) for neighbour_ids in ids]),
            "vec_id": np.concatenate(ids),
            "score": np.concatenate(scores),
        }
    )
