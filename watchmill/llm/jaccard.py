"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

Exact duplicates are removed first. Texts that share a prefix signature (see ``shingles``) form a
group. Each pass verifies a few pivots per group against the members of other components, then
removes those pivots; a group is resolved once all its members are in one component. A cluster of
thousands of near-duplicates thus costs about one comparison per member, without missing any edge
between components.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.functions.sql import exprs
from watchmill.llm.components import connected_components
from watchmill.llm.prefix_index import build_prefix_index
from watchmill.llm.shingles import CLASS_LIMITS, PARITY_WORDS
from watchmill.llm.tables import TEXT_BYTES, deduplicate_by_id
from watchmill.llm.workspace import (
    Workspace,
    target_file_count,
    materialize_for_application,
    workspace,
)
from watchmill.toolkit.ranking import first_per_key, skew_join_grouping_key, top_per_key

TRIAL_SIGNATURES = 6
# Enough to resolve the groups of all rare tokens in one pass.
FIRST_PIVOTS = CLASS_LIMITS[0]
PIVOT_GROWTH = 8
# Spark only pushes a per-key row limit below the shuffle for limits up to this value.
MAX_PIVOTS = 1000
DOC_SUMMARY_COLUMNS = ("doc_id", "size", "unshared", "parity")


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the lowest id in its component.

    Text is split on ASCII whitespace and A-Z is lowercased. Two documents are connected if their
    sets of ``words``-word shingles are at least ``percent`` similar. A shorter text is one shingle;
    a null or blank text has none and matches nothing. Ids are handled by ``deduplicate_by_id``.
    """
    return _compute_components(
        deduplicate_by_id(docs.select("doc_id", "text")), words, percent
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the lowest-id row of each component (see ``jaccard_components``), with all its columns."""
    docs = deduplicate_by_id(docs)
    duplicates = (
        _compute_components(docs, words, percent)
        .filter("component_id <> doc_id")
        .select("doc_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _compute_components(docs: DataFrame, words: int, percent: int) -> DataFrame:
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("words must be at least 1, and percent from 1 to 100")
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_BYTES} AS text")
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    num_files = target_file_count(docs)
    with workspace(docs.sparkSession, num_files) as work:
        index = build_prefix_index(
            first_per_key(texts, ["digest"], "doc_id"), words, percent, work
        )
        components = _cluster_similar_texts(
            index.filter("shingles IS NOT NULL"), percent, work
        )
        digest_components = _with_component(
            index.select("doc_id", "digest", "size"), components
        ).drop("doc_id")
        members = (
            texts.select("doc_id", "digest")
            .join(digest_components, "digest")
            .coalesce(num_files)
        )
        component_expr = "IF(size = 0, doc_id, class) AS component_id"
        return materialize_for_application(
            members.selectExpr("doc_id", "size AS n_shingles", component_expr)
        )


def _cluster_similar_texts(
    index: DataFrame, percent: int, work: Workspace
) -> DataFrame:
    """Return the connected components of all similar pairs in a prefix index."""
    shingle_sets = index.select("doc_id", "shingles")
    doc_signatures = index.drop("shingles", "digest")

    # A few signatures sampled across each prefix find most edges, which resolves most groups early.
    stride = f"ceil(size(signatures) / {TRIAL_SIGNATURES})"
    sample_expr = (
        f"explode(filter(reverse(signatures), (s, i) -> i % {stride} = 0)) AS signature"
    )
    members = work.store(
        doc_signatures.selectExpr(
            *DOC_SUMMARY_COLUMNS,
            "doc_id AS class",
            sample_expr,
            "size - unshared AS reach",
        )
    )
    edges = _verify_candidate_pairs(
        _candidates(_select_pivots(members, 1), members, percent), shingle_sets, percent
    )
    components = connected_components(edges, members.count(), work)

    members = _build_postings(_with_component(doc_signatures, components))
    num_pivots = FIRST_PIVOTS
    while not (members := _find_unresolved_groups(members, percent, work)).isEmpty():
        pivots = _select_pivots(members.filter("NOT in_largest"), num_pivots)
        pairs = work.store(_candidates(pivots, members, percent))
        if num_pairs := pairs.count():
            edges = components.union(
                _verify_candidate_pairs(pairs, shingle_sets, percent)
            )
            components = connected_components(
                edges, components.count() + num_pairs, work
            )
        if (unresolved := members.filter(f"rivals > {num_pivots:d}")).isEmpty():
            break
        remaining = unresolved.join(pivots, ["signature", "doc_id"], "left_anti")
        members = _with_component(remaining.drop("in_largest", "rivals"), components)
        num_pivots = min(num_pivots * PIVOT_GROWTH, MAX_PIVOTS)
    return components


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("class", F.coalesce("root", "doc_id")).drop("root")


def _build_postings(doc_signatures: DataFrame) -> DataFrame:
    postings_expr = "inline(arrays_zip(signatures, reaches)) AS (signature, reach)"
    return doc_signatures.selectExpr(*DOC_SUMMARY_COLUMNS, "class", postings_expr)


def _find_unresolved_groups(
    members: DataFrame, percent: int, work: Workspace
) -> DataFrame:
    """Return the members of groups that span several components, flagging those in the largest.

    The largest component needs no pivots, since the group's other members (at most ``rivals``) are
    each compared with all of it when they become pivots. Members whose ``reach``, an upper bound on
    overlap, is too low to match even the group's smallest set are dropped.
    """
    by_component = members.groupBy("signature", "class")
    component_stats = by_component.agg(*exprs("count(*) AS n", "min(size) AS size"))
    groups = component_stats.groupBy(*exprs(*skew_join_grouping_key("signature"))).agg(
        *exprs(
            "count(*) AS classes",
            "IF(max(n) > 1, max(struct(n, class)).class, NULL) AS largest",
            "min(size) AS least_size",
            "sum(n) - IF(max(n) > 1, max(n), 0) AS rivals",
        )
    )
    groups = groups.filter("classes > 1").select(
        "signature", "largest", "least_size", "rivals"
    )
    positional_filter = (
        f"reach * {100 + percent:d} >= (size + least_size) * {percent:d}"
    )
    joined = members.join(groups, "signature").filter(positional_filter)
    in_largest = "class <=> largest AS in_largest"
    return work.store(joined.selectExpr(*members.columns, in_largest, "rivals"))


def _select_pivots(members: DataFrame, num_pivots: int) -> DataFrame:
    """Select likely cluster centres: each group's members with the lowest unshared-shingle ratio."""
    return top_per_key(
        members, ["signature"], "unshared / size, doc_id", num_pivots, "turn"
    )


def _candidates(pivots: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Return cross-component (pivot, member) pairs that pass the positional and bitmap filters."""
    positional_filter = f"least(p.reach, m.reach) * {100 + percent:d} >= (p.size + m.size) * {percent:d}"
    hamming_terms = (
        f"bit_count(p.parity[{word}] ^ m.parity[{word}])"
        for word in range(PARITY_WORDS)
    )
    min_differences = " + ".join(["p.unshared", "m.unshared", *hamming_terms])
    bitmap_filter = f"({min_differences}) * {100 + percent:d} <= (p.size + m.size) * {100 - percent:d}"
    pairs = pivots.alias("p").join(members.alias("m"), "signature")
    return (
        pairs.filter(f"p.class <> m.class AND {positional_filter} AND {bitmap_filter}")
        .select("p.doc_id", "m.doc_id", "p.class", "m.class")
        .toDF("pivot_id", "member_id", "pivot_class", "member_class")
        .distinct()
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return both component ids of each pair whose exact Jaccard similarity meets the threshold."""
    pairs = pairs.join(shingle_sets.toDF("pivot_id", "ours"), "pivot_id")
    pairs = pairs.join(shingle_sets.toDF("member_id", "theirs"), "member_id")
    overlap = "bigint(size(array_intersect(ours, theirs)))"
    total_size = "size(ours) + size(theirs)"
    similar = pairs.filter(
        f"{overlap} * {100 + percent:d} >= bigint({total_size}) * {percent:d}"
    )
    return similar.select("pivot_class", "member_class")
