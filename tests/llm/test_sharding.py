import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, EDGE_CASE_ROWS, generate_text
from watchmill.llm import queries
from watchmill.llm.flows import FlowNetwork
from watchmill.llm.sharding import solve_min_cost_transfers, plan_shards, reshard
from watchmill.llm.tables import read_table


def size_of(text: str | None) -> int:
    return len((text or "").encode()) + 8


def shard_bytes(rows: list, texts: dict) -> list[int]:
    """Return the size of each shard in bytes, asserting that its slots are contiguous."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(r.slot for r in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return [
        sum(size_of(texts[row.doc_id]) for row in shards[n]) for n in range(len(shards))
    ]


def test_min_cost_flow_reroutes_greedy_path():
    network = FlowNetwork(4)
    costs = {(0, 1): 1, (0, 2): 5, (1, 2): 1, (1, 3): 5, (2, 3): 1}
    edges = {
        endpoints: network.connect(*endpoints, 1, cost=cost)
        for endpoints, cost in costs.items()
    }
    network.send_cheapest(0, 3)
    assert [
        endpoints for endpoints, edge in edges.items() if not network.flow(edge)
    ] == [(1, 2)]


@given(st.dictionaries(st.integers(-1, 9), st.integers(1, 10**14)), st.integers(1, 8))
@trials(deadline=None, database=None)
def test_transfers_minimise_data_movement(sizes, num_shards):
    capacity = -(-sum(sizes.values()) // num_shards)
    transfers = solve_min_cost_transfers(sizes, [capacity] * num_shards)
    assert {
        shard: sum(bytes_by_target.values())
        for shard, bytes_by_target in transfers.items()
    } == sizes
    assert (
        max(sum(map(Counter, transfers.values()), Counter()).values(), default=0)
        <= capacity
    )
    for shard in sizes.keys() & range(num_shards):
        assert transfers[shard][shard] == min(sizes[shard], capacity)


def test_only_shards_that_lose_rows_are_rewritten(spark, docs_of, tmp_path):
    texts = {n: generate_text(n, 30) for n in range(800)}
    old_shard = F.expr("CASE WHEN doc_id < 100 THEN 0 WHEN doc_id < 700 THEN 1 END")
    docs_df = docs_of([*texts.items(), *EDGE_CASE_ROWS]).withColumn(
        "old_shard", old_shard
    )
    rows = reshard(docs_df, [1, 1, 2], str(tmp_path / "shards")).collect()
    texts |= EDGE_CASE_DOCUMENTS
    assert len(rows) == len(texts) and {row.doc_id: row.text for row in rows} == texts
    assert {row["size"] for row in rows} == {"extra"}
    bytes_per_weight = sum(map(size_of, texts.values())) / 4
    for size, weight in zip(shard_bytes(rows, texts), [1, 1, 2], strict=True):
        assert abs(size - weight * bytes_per_weight) < 600
    assert all(row.old_shard == 1 for row in rows if row.shard == 1)
    assert all(row.shard == 0 for row in rows if row.old_shard == 0)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(texts) - 100


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(docs_of):
    texts = {n: generate_text(0 if n % 3 == 0 else n % 50 + 1, 30) for n in range(600)}
    texts[600] = generate_text(1, 2000)
    docs_df = docs_of(texts.items()).withColumn("old_shard", F.expr("int(doc_id % 4)"))
    rows = plan_shards(docs_df, [1] * 6).collect()
    sizes = shard_bytes(rows, texts)
    assert max(sizes) < 1.15 * min(sizes)
    shard_counts = Counter(
        text for text, _ in {(texts[row.doc_id], row.shard) for row in rows}
    )
    assert [text for text, num_shards in shard_counts.items() if num_shards > 1] == [
        texts[0]
    ]


def test_empty_input_returns_no_rows(docs_of, tmp_path):
    docs_df = docs_of([]).withColumn("old_shard", F.lit(0))
    assert reshard(docs_df, [1, 1], str(tmp_path / "shards")).collect() == []


def test_sample_data_is_balanced_across_shards(spark, sample):
    texts = dict(
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    rows = queries.resharded_documents(spark, sample).collect()
    expected = [
        (n, size_of(text), zlib.crc32(text.encode())) for n, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    sizes = shard_bytes(rows, texts)
    assert len(sizes) == 24 and max(sizes) < 1.03 * min(sizes)
