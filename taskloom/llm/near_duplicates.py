"""Detect near-duplicate documents by the weighted Jaccard similarity of their TF-IDF shingles.

1. Exact duplicates are collapsed into one *node*, identified by their smallest id.
2. Each node's shingles are weighted. Shingles unique to one node can never match, so they count towards its total
   weight and are then dropped; a node with too little remaining weight cannot reach the threshold.
3. Consistent weighted samples of the remaining shingles are banded into LSH buckets. Buckets with identical members
   are deduplicated.
4. Bucket members are compared exactly with a few *pivots* per pass, until every pair has been compared or is in the
   same cluster. A million near duplicates take a million comparisons, and no edge is lost to a bucket size cap.
   A member with too little shared weight to match even the lowest-weight member is pruned without comparison. Any
   other member that matches no pivot is checked against the whole bucket, using an exact upper bound first.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskloom.functions.columns import alias_columns
from taskloom.llm.batches import Batches, sizes_to_offsets, splitmix64, slice_batches
from taskloom.llm.components import connected_components
from taskloom.llm.frames import (
    left_join_prefiltered,
    broadcast_if_small,
    digest,
    select_id_and_text,
    unpack_row,
    pack_row,
)
from taskloom.llm.shingle_weights import CorpusSize, compute_tfidf_vectors
from taskloom.llm.shingles import weighted_intersection
from taskloom.llm.weighted_minhash import WeightedMinHash
from taskloom.operators.joins import SkewedJoinLookup
from taskloom.operators.ordering import top_n_per_group
from taskloom.sources.workspace import materialize

# Each bucket starts with one pivot. The count is multiplied by PIVOT_GROWTH on each pass, capped at MOST_PIVOTS.
PIVOT_GROWTH, MOST_PIVOTS = 64, 1000
# Approximate maximum number of members sampled for pivot selection, so that no task has to rank a huge bucket.
PIVOT_POOL = 50_000
# Approximate number of members per chunk. Pivots are joined to chunks to avoid replicating them for every member.
BUCKET_CHUNK_SIZE = 256
# Each pivot's vector is replicated across salt values so that one task compares it with about this many nodes.
PAIRS_PER_COPY = 64
# Similarities are sums of single-precision weights, so values this far below the threshold still count as matches.
_ROUNDING_TOLERANCE = 1e-6
# Bucket rows carry a compact node profile, including a parity bitmap, to prune most pairs without their vectors.
PARITY_BITS = 512
_PROFILE_COLUMNS = ("node", "total", "common", "lightest", "parity")


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity and LSH settings for near-duplicate detection.

    With the default bands, a pair at the threshold shares a bucket with probability 0.9999. ``idf_power`` below 1
    dampens the IDF: a large cluster of near duplicates makes its own shingles common, so full IDF would hide it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    rows_per_band: int = 5
    idf_power: float = 0.5


def _decode_vectors(
    rows: pa.RecordBatch, prefix: str = ""
) -> list[tuple[np.ndarray, np.ndarray]]:
    encoded_vectors = zip(
        rows[f"{prefix}shingles"].to_pylist(), rows[f"{prefix}weights"].to_pylist()
    )
    return [
        (np.frombuffer(shingles, np.int64), np.frombuffer(weights, np.float32))
        for shingles, weights in encoded_vectors
    ]


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap where each shingle flips one bit. Hamming distance is a lower bound on differing shingles."""
    bit_positions = (splitmix64(shingles.view(np.uint64)) % PARITY_BITS).astype(
        np.int64
    )
    return np.packbits(np.bincount(bit_positions, minlength=PARITY_BITS) % 2).view(
        np.int64
    )


def _assign_lsh_buckets(vectors: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return one row per node and band, with the node's profile. Each node starts as its own ``root``."""
    minhash = WeightedMinHash(config.bands, config.rows_per_band)

    def compute_sketches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "shingles"):
            features = [
                (float(w.min()), _parity_bitmap(s), minhash.buckets(s, w))
                for s, w in _decode_vectors(batch)
            ]
            columns = [
                batch["node"],
                batch["total"],
                batch["common"],
                *map(pa.array, zip(*features)),
            ]
            yield pa.record_batch(columns, [*_PROFILE_COLUMNS, "buckets"])

    schema = "node BIGINT, total DOUBLE, common DOUBLE, lightest DOUBLE, parity ARRAY<BIGINT>, buckets ARRAY<BIGINT>"
    sketches = materialize(vectors.mapInArrow(compute_sketches, schema))
    return sketches.select(
        F.explode("buckets").alias("bucket"),
        *_PROFILE_COLUMNS,
        F.col("node").alias("root"),
    )


def _find_unresolved_buckets(members: DataFrame) -> SkewedJoinLookup:
    """Return buckets that span multiple clusters, deduplicated by a 128-bit fingerprint of their members.

    Each row has the bucket's ``size``, the root of its ``largest`` cluster (null for a singleton), the number of
    members outside that cluster (``others``) and the minimum total weight (``least_total``).
    """
    hash_sums = {
        name: F.sum(F.xxhash64(F.lit(name), *_PROFILE_COLUMNS).cast("decimal(20, 0)"))
        for name in ("low", "high")
    }
    clusters = members.groupBy("bucket", "root").agg(
        *alias_columns(count=F.count("*"), total=F.min("total"), **hash_sums)
    )
    buckets = clusters.groupBy("bucket").agg(
        *alias_columns(
            size=F.sum("count"),
            top=F.max(F.struct("count", "root")),
            least_total=F.min("total"),
        ),
        *(F.sum(name).alias(name) for name in hash_sums),
    )
    largest_root = F.when(F.col("top.count") > 1, F.col("top.root"))
    n_others = F.col("size") - F.col("top.count")
    by_fingerprint = buckets.filter(n_others > 0).groupBy(
        *hash_sums,
        "size",
        "least_total",
        *alias_columns(largest=largest_root, others=n_others),
    )
    return SkewedJoinLookup(
        by_fingerprint.agg(F.min("bucket").alias("bucket")).drop(*hash_sums), ["bucket"]
    )


def _filter_candidate_members(
    members: DataFrame, unresolved_buckets: SkewedJoinLookup, threshold: float
) -> DataFrame:
    """Keep members of unresolved buckets with enough shared weight to reach the threshold within their bucket."""
    can_reach_threshold = F.col("common") * (1 + threshold) >= threshold * (
        F.col("total") + F.col("least_total")
    )
    return materialize(
        unresolved_buckets.attach_to(members).filter(can_reach_threshold)
    )


def _select_pivots(members: DataFrame, pass_number: int) -> SkewedJoinLookup:
    """Select each bucket's ``pivots`` by highest shared-weight ratio. The largest cluster needs none and is skipped."""
    n_pivots = min(PIVOT_GROWTH**pass_number, MOST_PIVOTS)
    sample_key = F.pmod(F.xxhash64("node", F.lit(pass_number)), F.lit(2**52)) / 2**52
    eligible = members.filter(
        ~F.col("root").eqNullSafe(F.col("largest"))
        & (sample_key * F.col("others") < PIVOT_POOL)
    )
    selected = top_n_per_group(
        eligible,
        ["bucket"],
        [(F.col("common") / F.col("total")).desc(), "node"],
        n_pivots,
    )
    pivots = selected.groupBy("bucket").agg(
        F.collect_list(F.struct(*_PROFILE_COLUMNS, "root")).alias("pivots")
    )
    return SkewedJoinLookup(pivots, ["bucket"])


def _chunk_buckets(members: DataFrame, pivots: SkewedJoinLookup) -> DataFrame:
    """Return one row per chunk of a bucket's ``members``, with the bucket's ``size`` and ``pivots``, if any."""
    chunk_id = F.pmod(
        F.xxhash64("node"), F.ceil(F.col("size") / BUCKET_CHUNK_SIZE)
    ).alias("pack")
    chunks = members.groupBy("bucket", "size", chunk_id).agg(
        F.collect_list(F.struct(*_PROFILE_COLUMNS, "root")).alias("members")
    )
    return pivots.attach_to(chunks.drop("pack"), "left")


def _profiles_to_arrays(profile_lists: pa.ListArray) -> list[dict[str, np.ndarray]]:
    """Convert each list of profiles to a dict with one NumPy array per field."""
    flattened = profile_lists.flatten()
    fields = {
        name: flattened.field(name).to_numpy()
        for name in (*_PROFILE_COLUMNS, "root")
        if name != "parity"
    }
    fields["parity"] = (
        flattened.field("parity")
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(-1, PARITY_BITS // 64)
    )
    offsets = sizes_to_offsets(profile_lists.value_lengths().fill_null(0).to_numpy())
    return [
        {name: values[start:stop] for name, values in fields.items()}
        for start, stop in pairwise(offsets)
    ]


def _compute_candidate_masks(
    members: dict, pivots: dict, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for which members are pivots and which cross-cluster member-pivot pairs pass the profile bound."""
    member_cols = {name: values[:, None] for name, values in members.items()}
    hamming_distance = np.bitwise_count(pivots["parity"] ^ member_cols["parity"]).sum(
        axis=2
    )
    min_unshared = hamming_distance * np.minimum(
        pivots["lightest"], member_cols["lightest"]
    )
    max_intersection = np.minimum(pivots["common"], member_cols["common"])
    max_intersection = np.minimum(
        max_intersection, (pivots["common"] + member_cols["common"] - min_unshared) / 2
    )
    can_reach_threshold = max_intersection * (1 + threshold) >= threshold * (
        pivots["total"] + member_cols["total"]
    )
    is_pivot = (pivots["node"] == member_cols["node"]).any(axis=1)
    return (
        is_pivot,
        (pivots["root"] != member_cols["root"])
        & (~is_pivot[:, None] | (pivots["node"] < member_cols["node"]))
        & can_reach_threshold,
    )


def _prefilter_pivots(chunks: DataFrame, threshold: float) -> DataFrame:
    """Explode chunks to one row per member, with ``is_pivot`` and the node ids of its candidate ``pivots``."""

    def prefilter_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            start, results, n_pairs = 0, [], 0
            for stop, (members, pivots) in enumerate(
                zip(
                    _profiles_to_arrays(batch["members"]),
                    _profiles_to_arrays(batch["pivots"]),
                ),
                1,
            ):
                is_pivot, is_candidate = _compute_candidate_masks(
                    members, pivots, threshold
                )
                results.append(
                    (
                        is_pivot,
                        is_candidate.sum(axis=1),
                        pivots["node"][is_candidate.nonzero()[1]],
                    )
                )
                if (
                    n_pairs := n_pairs + is_candidate.size
                ) >= BUCKET_CHUNK_SIZE * MOST_PIVOTS or stop == len(batch):
                    yield explode_members(
                        batch[start:stop], *map(np.concatenate, zip(*results))
                    )
                    start, results, n_pairs = stop, [], 0

    def explode_members(
        rows: pa.RecordBatch,
        is_pivot: np.ndarray,
        pivot_counts: np.ndarray,
        pivot_nodes: np.ndarray,
    ) -> pa.RecordBatch:
        chunk_sizes = rows["members"].value_lengths().to_numpy()
        columns = {
            name: np.repeat(rows[name].to_numpy(), chunk_sizes)
            for name in ("bucket", "size")
        }
        pivots = pa.ListArray.from_arrays(
            sizes_to_offsets(pivot_counts).astype(np.int32), pivot_nodes
        )
        return pa.record_batch(
            columns
            | {
                "member": rows["members"].flatten(),
                "is_pivot": is_pivot,
                "pivots": pivots,
            }
        )

    member_type = chunks.schema["members"].dataType.elementType.simpleString()
    schema = f"bucket BIGINT, size BIGINT, member {member_type}, is_pivot BOOLEAN, pivots ARRAY<BIGINT>"
    return materialize(
        chunks.mapInArrow(prefilter_batches, schema).select(
            "bucket", "size", "member.*", "is_pivot", "pivots"
        )
    )


def _generate_candidate_pairs(members: DataFrame) -> DataFrame:
    """Pair each prefiltered ``node`` with every candidate ``pivot``."""
    # Near duplicates share most of their buckets, so deduplicate each node's pivots before generating pairs.
    pivots = F.array_distinct(F.flatten(F.collect_set("pivots")))
    salt = F.pmod(F.xxhash64("node"), F.ceil(F.max("size") / PAIRS_PER_COPY))
    nodes = members.groupBy("node").agg(pivots.alias("pivots"), salt.alias("copy"))
    return materialize(nodes.select(F.explode("pivots").alias("pivot"), "node", "copy"))


def _verify_pairs(pairs: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs whose exact weighted Jaccard similarity reaches the threshold."""

    def verify_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "shingles"):
            intersection = np.array(
                [
                    weighted_intersection(*a, *b)
                    for a, b in zip(
                        _decode_vectors(batch), _decode_vectors(batch, "pivot_")
                    )
                ]
            )
            union = (
                batch["total"].to_numpy()
                + batch["pivot_total"].to_numpy()
                - intersection
            )
            yield batch.select(["node", "pivot"]).filter(
                intersection >= threshold * union
            )

    pivot_vectors = vectors.select(
        F.col("node").alias("pivot"),
        *(
            F.col(name).alias(f"pivot_{name}")
            for name in ("total", "shingles", "weights")
        ),
    )
    salted_pivots = pivot_vectors.join(
        broadcast_if_small(pairs.select("pivot", "copy").distinct()), "pivot"
    )
    pair_vectors = vectors.join(broadcast_if_small(pairs), "node").join(
        salted_pivots.hint("merge"), ["pivot", "copy"]
    )
    return materialize(
        pair_vectors.mapInArrow(verify_batches, "node BIGINT, pivot BIGINT")
    )


def _with_roots(rows: DataFrame, roots: SkewedJoinLookup | None) -> DataFrame:
    if roots is None:
        return rows.withColumn("root", F.col("node"))
    return roots.attach_to(rows.drop("root"), "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _cluster_nodes(
    vectors: DataFrame, config: NearDuplicateConfig
) -> SkewedJoinLookup | None:
    """Return the cluster root of every connected node, or None if no two nodes are similar."""
    members = _assign_lsh_buckets(vectors, config)
    roots = None
    pass_number = 0
    threshold = config.threshold - _ROUNDING_TOLERANCE
    while not (unresolved_buckets := _find_unresolved_buckets(members)).table.isEmpty():
        members = _filter_candidate_members(members, unresolved_buckets, threshold)
        members = _prefilter_pivots(
            _chunk_buckets(members, _select_pivots(members, pass_number)), threshold
        )
        edges = _verify_pairs(_generate_candidate_pairs(members), vectors, threshold)
        if not edges.isEmpty():
            roots = connected_components(edges.union(roots.table) if roots else edges)
        # Drop the pivots, which have now been checked against every member of their bucket.
        members = _with_roots(
            members.filter(~F.col("is_pivot")).select("bucket", *_PROFILE_COLUMNS),
            roots,
        )
        pass_number += 1
    return roots


def cluster_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the smallest id among its transitive duplicates) and ``kept`` flag.

    Identical texts always share a cluster and count once in the document frequencies; null text is treated as empty.
    Text without words matches only exact duplicates, and text shorter than a shingle forms a single shingle. Duplicate
    rows get identical results, and different texts with the same smallest id share a cluster. Rows with a null id are
    excluded from clustering: they get a null ``class_id`` and are kept. Empty input returns no rows, and other columns
    are ignored.
    """
    hashed_docs = select_id_and_text(docs).withColumn("digest", digest(F.col("text")))
    docs_with_id = hashed_docs.filter(F.isnotnull("doc_id"))
    distinct_texts = materialize(
        docs_with_id.groupBy("digest").agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            F.max(F.octet_length("text")).alias("bytes"),
        )
    )
    corpus_size = CorpusSize(
        *distinct_texts.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    )
    exact_duplicates = SkewedJoinLookup(
        distinct_texts.filter(F.col("copies") > 1)
        .select("digest", "node")
        .hint("rebalance"),
        ["digest"],
    )

    joined = left_join_prefiltered(exact_duplicates, docs_with_id)
    unique_docs = joined.filter(F.isnull("node")).select(
        F.col("doc_id").alias("node"), "text"
    )
    canonical_docs = (
        joined.filter(F.col("node") == F.col("doc_id"))
        .select("node", "text")
        .distinct()
    )
    vectors = compute_tfidf_vectors(
        unique_docs.union(canonical_docs),
        corpus_size,
        config.shingle_words,
        config.idf_power,
        config.threshold - _ROUNDING_TOLERANCE,
    )
    roots = _cluster_nodes(materialize(vectors), config)

    nodes = exact_duplicates.attach_to(hashed_docs.drop("text"), "left").select(
        "doc_id", F.coalesce("node", "doc_id").alias("node")
    )
    class_id = F.when(F.isnotnull("doc_id"), F.col("root"))
    is_kept = F.col("doc_id").eqNullSafe(class_id)
    return _with_roots(nodes, roots).select(
        "doc_id", class_id.alias("class_id"), is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, with all its columns. Rows with a null id are always kept."""
    clusters = cluster_near_duplicates(docs, config).filter(F.isnotnull("doc_id"))
    id_stats = clusters.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_ids = SkewedJoinLookup(
        id_stats.filter(~F.col("kept") | (F.col("rows") > 1)).drop("rows"), ["doc_id"]
    )
    joined = left_join_prefiltered(
        duplicate_ids,
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), pack_row(docs)),
    )
    deduplicated = top_n_per_group(
        joined.filter("kept"), ["doc_id"], [F.to_json("row")], 1
    )
    return unpack_row(
        joined.filter(F.isnull("kept")).select("row").union(deduplicated.select("row")),
        {},
    )
