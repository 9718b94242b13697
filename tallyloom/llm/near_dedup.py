"""Near-duplicate detection: circulant MinHash, LSH banding, and exact Jaccard verification.

Documents with identical shingle sets collapse into one node. Nodes that share an LSH bucket are
candidates, but a bucket is never expanded into all of its pairs:

1. Each member is compared with the bucket's leader, and verified edges are merged into connected
   components. A bucket whose members all fall in one component needs no further work.
2. Members of the remaining buckets go through an exact prefix filter. Each is first compared with
   the best candidate for each of its rarest shingles, and then with every remaining candidate that
   is in another component, shares a band with it and could still reach the threshold.
3. Templated pages have no rare shingles, so the prefix filter would generate every pair. When a
   shingle occurs in many components, buckets are split by a second band instead: nodes with that
   shingle are compared if they share two bands. This misses two pairs in 100,000 at a similarity
   of 0.75, and fewer above it.

Buckets and candidate lists are never capped, and a cluster of near-duplicates costs a few
comparisons per member. Every edge is verified against the full shingle sets.

Documents with no words, including null texts, never match. Rows with a duplicate ``doc_id`` are
compared on their own text, regardless of length. Exactly one row per component is kept, even among
duplicate rows: the one with the smallest id, with nulls ordered last. Other columns do not affect
the result, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    first,
    isnull,
    max_by,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tallyloom.llm.bloom import build_bloom_filter
from tallyloom.llm.corpus import (
    Batches,
    Columns,
    doc_id_sort_key,
    map_batches,
    stored,
    text_or_empty,
)
from tallyloom.llm.minhash import BandingConfig, CirculantHasher, iter_shingle_sets
from tallyloom.operators.components import connected_components
from tallyloom.operators.joins import null_safe_join

_DOCUMENT = ["doc_id", "fingerprint"]
_FEW_COMPONENTS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``shingle_words``-word shingles reach Jaccard index ``threshold``."""

    threshold: float = 0.75
    shingle_words: int = 5
    banding: BandingConfig = BandingConfig()


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    The result includes ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept``.
    """
    return _label_components(docs, similarity).select(
        "doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        (col("keeper.row") == col("row")).alias("kept"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per group, with all its columns. Unique documents skip the shuffle."""
    keep_flags = stored(
        _label_components(docs, similarity)
        .filter(col("group_size") > 1)
        .groupBy(*_DOCUMENT)
        .agg(bool_or(col("keeper.row") == col("row")).alias("kept"))
    )
    candidates, unique_docs = build_bloom_filter(keep_flags, col("fingerprint")).split(
        docs, _fingerprint()
    )
    candidates = candidates.select(struct("*").alias("row"), "doc_id", _fingerprint())
    flagged = null_safe_join(candidates, keep_flags, _DOCUMENT, "left")
    canonical_docs = flagged.filter("kept").dropDuplicates(_DOCUMENT)
    return unique_docs.union(
        flagged.filter(isnull("kept")).union(canonical_docs).select("row.*")
    )


def _fingerprint() -> Column:
    return xxhash64("doc_id", text_or_empty()).alias("fingerprint")


def _label_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Label each row with its component's canonical row (``keeper``) and ``group_size``."""
    sketches = stored(
        _compute_sketches(docs, similarity).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    by_set_hash = sketches.filter(col("n_shingles") > 0).groupBy("set_hash")
    node_id = F.min("row").alias("node")
    shared = stored(
        _find_shared_buckets(
            by_set_hash.agg(node_id, first("buckets").alias("buckets"))
        )
    )
    sets = stored(
        _compute_candidate_shingles(docs, sketches, shared, similarity.shingle_words)
    )
    components = _find_linked_components(shared, sets, similarity)

    members = null_safe_join(
        sketches.drop("buckets"), by_set_hash.agg(node_id), ["set_hash"], "left"
    )
    members = stored(
        members.withColumn("node", coalesce("node", "row"))
        .join(components, "node", "left")
        .select(
            *_DOCUMENT,
            "row",
            "n_shingles",
            coalesce("component", "node").alias("component"),
        )
    )
    groups = members.groupBy("component").agg(
        F.min(doc_id_sort_key("fingerprint", "row")).alias("keeper"),
        count("*").alias("group_size"),
    )
    return null_safe_join(members, groups, ["component"])


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Batches) -> Iterator[Columns]:
        hasher = CirculantHasher(similarity.banding)
        for batch in batches:
            sets = list(iter_shingle_sets(batch["text"], similarity.shingle_words))
            sketch_fns = (len, xxhash.xxh3_128_digest, hasher.buckets)
            yield batch["doc_id"], batch["fingerprint"], *(
                list(map(f, sets)) for f in sketch_fns
            )

    return map_batches(
        docs.select(
            col("doc_id").cast("long"), _fingerprint(), text_or_empty().alias("text")
        ),
        sketch_batches,
        "doc_id long, fingerprint long, n_shingles long, set_hash binary, buckets array<long>",
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one node, each with its bucket's ``leader``."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("n")
    )
    return null_safe_join(members, buckets.filter(col("n") > 1), ["bucket"])


def _compute_candidate_shingles(
    docs: DataFrame, sketches: DataFrame, shared: DataFrame, width: int
) -> DataFrame:
    """Rescan the texts to compute ``shingles`` for every node that shares a bucket."""

    def shingle_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield batch["node"], list(iter_shingle_sets(batch["text"], width))

    nodes = sketches.select(col("row").alias("node"), *_DOCUMENT)
    candidates = stored(nodes.join(shared.select("node").distinct(), "node", "semi"))
    texts = docs.select(col("doc_id").cast("long"), _fingerprint(), "text")
    texts, _ = build_bloom_filter(candidates, col("fingerprint")).split(
        texts, col("fingerprint")
    )
    candidate_texts = null_safe_join(
        texts.dropDuplicates(_DOCUMENT), candidates, _DOCUMENT
    )
    return map_batches(
        candidate_texts.select("node", "text"),
        shingle_batches,
        "node long, shingles array<long>",
    )


def _find_linked_components(
    shared: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of every ``node`` that has a verified edge."""
    threshold = Fraction(similarity.threshold).limit_denominator(1000)
    edges = _confirm(
        shared.select("node", col("leader").alias("other")), sets, threshold
    )
    components = stored(connected_components(edges))

    large_buckets = _with_component(shared.filter(col("n") > 2), components)
    unresolved = (
        large_buckets.groupBy("bucket")
        .agg(_spans_multiple_components())
        .filter("several")
    )
    members = null_safe_join(large_buckets, unresolved, ["bucket"], "semi").groupBy(
        "node", "component"
    )
    nodes = stored(members.agg(sort_array(collect_list("bucket")).alias("buckets")))
    prefixes = stored(_compute_prefixes(sets.join(nodes, "node"), threshold))
    for find_pairs in (_find_best_candidate_pairs, _find_remaining_candidate_pairs):
        labelled = _with_component(prefixes, components)
        if (
            find_pairs is _find_remaining_candidate_pairs
            and similarity.banding.bands > 1
        ):
            labelled = _split_hot_shingles(labelled, nodes)
        pairs = stored(_sharing_a_band(find_pairs(labelled), nodes))
        if pairs.isEmpty():
            continue
        new_edges = _confirm(pairs, sets, threshold)
        if not new_edges.isEmpty():
            components = stored(connected_components(new_edges.union(components)))
    return components


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    labelled = nodes.join(components, "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _spans_multiple_components() -> Column:
    return (F.min("component") != F.max("component")).alias("several")


def _confirm(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges for the (``node``, ``other``) pairs whose exact Jaccard meets the threshold."""
    node_sets = sets.toDF("node", "own")
    overlap = F.size(array_intersect("own", "theirs")).cast("long")
    total_size = F.size("own").cast("long") + F.size("theirs")
    min_overlap_ratio = threshold / (1 + threshold)
    return stored(
        null_safe_join(
            pairs.filter(col("node") != col("other")).distinct(), node_sets, ["node"]
        )
        .join(sets.toDF("other", "theirs"), "other")
        .filter(
            overlap * min_overlap_ratio.denominator
            >= total_size * min_overlap_ratio.numerator
        )
        .select(col("node").alias("source"), col("other").alias("target"))
    )


def _compute_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute each node's prefix shingles for the prefix filter.

    A prefix shingle could be the rarest one shared with a similar node in another component. With
    shingles ordered rarest first, the overlap of two nodes is bounded by the number either has from
    that shingle onward. ``reach`` is the largest candidate size for which that bound still meets
    the threshold.
    """
    size = F.size("shingles").alias("size")
    shingle = explode("shingles").alias("shingle")
    postings = sets.select("node", "component", size, shingle)
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"), _spans_multiple_components()
    )
    by_frequency_desc = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    min_overlap_ratio = threshold / (1 + threshold)
    return (
        null_safe_join(
            postings.drop("component"), shingle_stats.filter("several"), ["shingle"]
        )
        .withColumn("rest", row_number().over(by_frequency_desc))
        .withColumn(
            "reach",
            expr(
                f"rest * {min_overlap_ratio.denominator}L div {min_overlap_ratio.numerator} - size"
            ),
        )
        .filter(
            col("reach") * threshold.denominator >= col("size") * threshold.numerator
        )
        .select("shingle", "node", "size", "reach")
    )


def _split_hot_shingles(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace shingles that occur in many components with hashes of their nodes' bucket pairs."""
    counts = (
        _select_index_prefixes(prefixes)
        .groupBy("shingle")
        .agg(count_distinct("other_component"))
    )
    hot_shingles = stored(counts.filter(counts[1] > _FEW_COMPONENTS).select("shingle"))
    if hot_shingles.isEmpty():
        return prefixes
    bucket_pairs = (
        prefixes.join(hot_shingles, "shingle", "semi")
        .groupBy("node", "size", "component")
        .agg(F.max("reach").alias("reach"))
        .join(nodes.drop("component"), "node")
        .withColumn("first", explode("buckets"))
        .withColumn("second", explode("buckets"))
        .filter(col("first") < col("second"))
        .withColumn("shingle", xxhash64("first", "second"))
    )
    return stored(
        prefixes.join(hot_shingles, "shingle", "anti").unionByName(
            bucket_pairs[prefixes.columns]
        )
    )


def _sharing_a_band(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    node_buckets = nodes.select("node", "buckets")
    joined = pairs.join(node_buckets, "node").join(
        node_buckets.toDF("other", "theirs"), "other"
    )
    return joined.filter(arrays_overlap("buckets", "theirs")).select("node", "other")


def _select_index_prefixes(prefixes: DataFrame) -> DataFrame:
    """Select the prefix rows that index a node as the smaller side of a pair."""
    return prefixes.filter(col("reach") >= col("size")).select(
        "shingle",
        col("node").alias("other"),
        *(col(name).alias(f"other_{name}") for name in ("component", "size", "reach")),
    )


def _passes_size_filter() -> Column:
    return (
        (col("component") != col("other_component"))
        & (col("size") <= col("other_reach"))
        & (col("other_size") <= col("reach"))
    )


def _find_best_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """For each prefix shingle, pair each node with the candidate that has the least unique text."""
    best_candidate = max_by(struct("*"), col("other_reach") / col("other_size"))
    best_per_shingle = (
        _select_index_prefixes(prefixes)
        .groupBy("shingle")
        .agg(best_candidate.alias("row"))
    )
    pairs = prefixes.join(best_per_shingle.select("row.*"), "shingle").filter(
        _passes_size_filter()
    )
    return pairs.select("node", "other").distinct()


def _find_remaining_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Return all cross-component pairs that pass the prefix filter.

    Pairs within a component are never generated.
    """
    index = _select_index_prefixes(prefixes)
    join_keys = ["shingle", "other_component"]
    bounds = index.groupBy(*join_keys).agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    probes = prefixes.join(bounds, "shingle").filter(_passes_size_filter())
    pairs = (
        probes.drop("other_size", "other_reach")
        .join(index, join_keys)
        .filter(_passes_size_filter())
    )
    larger_first = array("size", "node") > array("other_size", "other")
    return pairs.filter(larger_first).select("node", "other").distinct()
