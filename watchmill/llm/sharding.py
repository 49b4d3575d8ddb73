"""Reshard a stored corpus by byte size while minimizing data movement.

Rows are hashed into a bounded number of blocks. A minimum-cost flow from the old shard sizes to
the new capacities determines the bytes to transfer, and each transfer is filled with whole blocks.
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmill.functions.sql import exprs
from watchmill.llm.flows import FlowNetwork
from watchmill.llm.tables import TEXT_BYTES, deduplicate_by_id, create_broadcast_table
from watchmill.llm.workspace import materialize_for_application, workspace
from watchmill.toolkit.ranking import with_running_totals, skew_join_grouping_key

# Row size in bytes: the text plus an 8-byte id.
ROW_SIZE_EXPR = f"bigint(octet_length({TEXT_BYTES})) + 8"
LARGE_BLOCK_FRACTION = 0.02
BYTES_PER_BAND = 64 << 20

Block = tuple[int, int]


def with_old_shard(source_df: DataFrame) -> DataFrame:
    """Add ``old_shard``, the rank of each row's file path, to a DataFrame read directly from files."""
    df = source_df.select(
        "_metadata.file_path", F.struct(*source_df.drop("old_shard")).alias("row")
    )
    paths = sorted(path for (path,) in df.select("file_path").distinct().collect())
    indexed_paths = list(enumerate(paths))
    lookup_df = create_broadcast_table(
        source_df.sparkSession, "old_shard int, file_path string", indexed_paths
    )
    return df.join(lookup_df, "file_path").select("row.*", "old_shard")


def reshard(docs: DataFrame, weights: Sequence[int], output_folder: str) -> DataFrame:
    """Apply the plan from ``plan_shards`` and return all rows with their ``shard`` and ``slot``.

    Old shards with no outgoing rows stay in place. Rows from all other shards are written under
    ``shard=N`` in ``output_folder``, which must not exist; the caller must clean up their old files.
    Existing ``shard`` and ``slot`` columns are replaced. Null and duplicate ids are handled by
    ``deduplicate_by_id``.
    """
    docs = deduplicate_by_id(docs.drop("shard", "slot"))
    plan = plan_shards(docs, weights)
    source_shards = plan.filter("old_shard <> shard").select("old_shard").distinct()
    needs_rewrite = F.coalesce("old_shard", F.lit(-1)).isin(
        [shard for (shard,) in source_shards.collect()]
    )

    def join_assignments(condition: Column) -> DataFrame:
        # The plan has one row per document, so never broadcast it, even if it is currently small.
        assignments = (
            plan.filter(condition).select("doc_id", "shard", "slot").hint("merge")
        )
        return docs.filter(condition).join(assignments, "doc_id")

    with workspace(docs.sparkSession) as ws:
        # Range-partition so each file is a contiguous slot range and tasks don't write to every shard.
        output_df = ws.store(join_assignments(needs_rewrite)).repartitionByRange(
            "shard", "slot"
        )
        writer = output_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        )
        writer.parquet(output_folder, compression="zstd")
    written_df = docs.sparkSession.read.schema(output_df.schema).parquet(output_folder)
    written_df = written_df.select(*(written_df[name] for name in output_df.columns))
    return (
        written_df
        if plan.filter(~needs_rewrite).isEmpty()
        else written_df.unionByName(join_assignments(~needs_rewrite))
    )


def plan_shards(
    docs: DataFrame, weights: Sequence[int], max_blocks: int = 65_536
) -> DataFrame:
    """Return the size, target ``shard`` and ``slot`` of each document.

    ``docs`` needs a unique doc_id, text and old_shard. Shard N receives bytes in proportion to
    ``weights[N]``; old shards outside that range are drained, and a null old shard counts as -1.
    Identical texts are co-located unless their total size exceeds the smallest shard's capacity.
    Null text is treated as empty. Slots are contiguous from 0, in a deterministic pseudo-random order.
    """
    if not weights or min(weights) < 1:
        raise ValueError(
            "there must be at least one shard, and every share must be positive"
        )
    spark = docs.sparkSession
    with workspace(spark) as ws:
        df = ws.store(
            docs.selectExpr(
                "doc_id",
                f"{ROW_SIZE_EXPR} AS size",
                "int(coalesce(old_shard, -1)) AS old_shard",
                f"xxhash64({TEXT_BYTES}) AS text_hash",
            )
        )
        total_bytes, num_old_shards = df.agg(
            F.sum("size"), F.count_distinct("old_shard")
        ).first()
        boundaries = [
            (total_bytes or 0) * cum_weight // sum(weights)
            for cum_weight in accumulate(weights, initial=0)
        ]
        capacities = [end - start for start, end in pairwise(boundaries)]
        blocks_per_shard = max(max_blocks // max(num_old_shards, 1), 1)
        df = ws.store(_with_block_ids(df, min(capacities), blocks_per_shard))

        sizes = df.groupBy("home", "block").sum("size").collect()
        assignments = assign_blocks_to_shards(
            {(home, block): size for home, block, size in sizes}, capacities
        )
        assignment_rows = [(*block, shard) for block, shard in assignments.items()]
        assignments_df = create_broadcast_table(
            spark, "home int, block int, shard int", assignment_rows
        )
        df = df.join(assignments_df, ["home", "block"])
        num_bands = max(capacities) // BYTES_PER_BAND + 1
        df = df.withColumn("band", F.pmod(F.hash("doc_id"), num_bands))
        df = with_running_totals(
            df, [F.hash("doc_id"), "doc_id"], {"place": "1"}, ["shard"]
        )
        return materialize_for_application(
            df.selectExpr("doc_id", "size", "old_shard", "shard", "place - 1 AS slot")
        )


def solve_min_cost_transfers(
    shard_sizes: Mapping[int, int], capacities: Sequence[int]
) -> dict[int, dict[int, int]]:
    """Return the bytes each old shard keeps or sends to each new shard, minimizing bytes moved.

    Data that stays in place has zero cost. All moves cost the same, so they share one hub node
    instead of an edge per shard pair, which keeps the network linear in the number of shards.
    """
    source, sink, hub, target_offset = range(4)
    network = FlowNetwork(target_offset + len(capacities) + len(shard_sizes))
    in_place_edges = {}
    outgoing_edges = {}
    incoming_edges = {}
    for shard, capacity in enumerate(capacities):
        incoming_edges[shard] = network.connect(hub, target_offset + shard, capacity)
        network.connect(target_offset + shard, sink, capacity)
    for node, (shard, size) in enumerate(
        sorted(shard_sizes.items()), target_offset + len(capacities)
    ):
        network.connect(source, node, size)
        outgoing_edges[shard] = network.connect(node, hub, size, cost=1)
        if shard in incoming_edges:
            in_place_edges[shard] = network.connect(node, target_offset + shard, size)
    network.send_cheapest(source, sink)

    transfers: dict[int, dict[int, int]] = {shard: {} for shard in shard_sizes}
    for shard, edge in in_place_edges.items():
        transfers[shard][shard] = network.flow(edge)
    demands = [
        (shard, network.flow(edge))
        for shard, edge in incoming_edges.items()
        if network.flow(edge)
    ]
    for shard, edge in outgoing_edges.items():
        surplus = network.flow(edge)
        while surplus:
            target, demand = demands.pop()
            sent = transfers[shard][target] = min(surplus, demand)
            surplus -= sent
            if demand > sent:
                demands.append((target, demand - sent))
    return transfers


def assign_blocks_to_shards(
    block_sizes: Mapping[Block, int], capacities: Sequence[int]
) -> dict[Block, int]:
    """Return the target shard for each block, keyed by (old shard, block number).

    Large blocks would cause large errors when rounding the flow, so they are assigned first: to
    their old shard if they fit, otherwise to the one with the most unreserved capacity. The
    remaining blocks fill the transfers, largest first.
    """
    free_bytes, assignments = list(capacities), {}
    small_blocks = defaultdict(list)
    small_block_bytes = Counter()
    large_blocks = []
    large_block_threshold = LARGE_BLOCK_FRACTION * min(capacities)
    for block in sorted(block_sizes, key=lambda block: (-block_sizes[block], block)):
        if block_sizes[block] > large_block_threshold:
            large_blocks.append(block)
        else:
            small_blocks[block[0]].append(block)
            small_block_bytes[block[0]] += block_sizes[block]
    for block in large_blocks:
        shard, size = block[0], block_sizes[block]
        if not 0 <= shard < len(free_bytes) or free_bytes[shard] < size:
            fit_scores = [
                (min(free, size), free - small_block_bytes[i])
                for i, free in enumerate(free_bytes)
            ]
            shard = fit_scores.index(max(fit_scores))
        assignments[block] = shard
        free_bytes[shard] -= size

    # Carry each target's rounding error forward so the next shard sending to it compensates.
    rounding_errors = Counter()
    transfers = solve_min_cost_transfers(
        small_block_bytes, [max(free, 0) for free in free_bytes]
    )
    for source_shard, quotas in sorted(transfers.items()):
        balance_heap = [
            (rounding_errors[shard] - quota, shard)
            for shard, quota in quotas.items()
            if quota
        ]
        heapq.heapify(balance_heap)
        for block in small_blocks[source_shard]:
            balance, assignments[block] = balance_heap[0]
            heapq.heapreplace(
                balance_heap, (balance + block_sizes[block], assignments[block])
            )
        for balance, shard in balance_heap:
            rounding_errors[shard] = balance
    return assignments


def _with_block_ids(
    df: DataFrame, max_group_bytes: int, blocks_per_shard: int
) -> DataFrame:
    """Add ``home`` and ``block``, shared by duplicate texts totalling at most ``max_group_bytes``."""
    duplicate_groups = (
        df.groupBy(*exprs(*skew_join_grouping_key("text_hash")))
        .agg(*exprs("min(old_shard) AS first", "sum(size) AS bytes", "count(*) AS n"))
        .filter(f"n > 1 AND bytes <= {max_group_bytes:d}")
    )
    return df.join(
        duplicate_groups.select("text_hash", "first"), "text_hash", "left"
    ).selectExpr(
        "doc_id",
        "size",
        "old_shard",
        "coalesce(first, old_shard) AS home",
        f"int(pmod(IF(first IS NULL, xxhash64(doc_id), text_hash), {blocks_per_shard:d})) AS block",
    )
