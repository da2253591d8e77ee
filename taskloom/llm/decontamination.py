"""Detect documents that contain verbatim or near-duplicate copies of evaluation benchmark items.

Each item-length sliding window of a document is compared with the items that share enough word shingles with it, and
candidates are verified by exact weighted Jaccard similarity. Each shingle occurrence is weighted by its character
count, which downweights runs of short function words. Optionally, candidates are retrieved by SimHash instead, using
multi-index hashing (Norouzi et al., 2012) to find all fingerprints within a Hamming radius. The benchmark is broadcast
in size-bounded shards, so documents are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from taskloom.functions.columns import alias_columns
from taskloom.llm.batches import (
    Batches,
    sizes_to_offsets,
    cache_per_worker,
    concat_ranges,
    run_start_mask,
    slice_batches,
)
from taskloom.llm.frames import (
    left_join_prefiltered,
    select_id_and_text,
    sanitize_text,
    unpack_row,
    pack_row,
)
from taskloom.llm.shingles import Shingles, weighted_intersection, shingle_texts
from taskloom.operators.joins import SkewedJoinLookup
from taskloom.operators.ordering import running_total
from taskloom.sources.workspace import materialize

# Target size of a benchmark shard; a single large item can exceed it. Each shard takes one scan of the documents.
PART_BYTES = 16 * 1024**2
# Number of windows fingerprinted and looked up per batch.
_WINDOW_BATCH_SIZE = 256
_PRESENCE_BITS = 24

_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "distance": pa.int64(),
        "similarity": pa.float64(),
    }
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Matching settings. A window matches an item if their similarity is at least ``threshold``.

    By default, all matching windows are found. Setting ``radius`` also limits the Hamming distance between their
    64-bit fingerprints. This still finds every verbatim copy but lowers recall for edited ones: a radius of 17 misses
    about 20% of those with similarity 0.6. ``blocks`` affects only the speed of that search.
    """

    shingle_words: int = 3
    threshold: float = 0.6
    radius: int | None = None
    blocks: int = 6


def _union_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the integers in the union of the ranges. Both ``starts`` and ``stops`` must be sorted ascending."""
    return concat_ranges(np.maximum(starts, np.append(0, stops[:-1])), stops)


def compute_simhashes(
    shingles: Shingles, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each shingle window, using prefix sums to share work between overlapping windows."""
    positions = _union_ranges(starts, stops)
    hash_bytes = shingles.hashes[positions].view(np.uint8).reshape(-1, 8)
    weights = shingles.characters[positions]
    signs = np.unpackbits(hash_bytes, axis=1).view(np.int8) * 2 - 1
    prefix_sums = np.zeros((len(positions) + 1, 64), np.int64)
    np.cumsum(signs * weights[:, None], axis=0, out=prefix_sums[1:])
    offsets = np.searchsorted(positions, starts)
    return (
        np.packbits(
            prefix_sums[offsets + stops - starts] > prefix_sums[offsets], axis=1
        )
        .view(np.uint64)
        .ravel()
    )


class HammingIndex:
    """Finds all fingerprints within Hamming distance ``radius`` of a query.

    Any such fingerprint is within ``radius // blocks`` bits of the query in at least one block, so each block's sorted
    values are probed with every variant of the query that has at most that many bits flipped.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, blocks: int):
        self._prints = fingerprints
        self._radius = radius
        self._blocks = []
        for low, high in pairwise(64 * block // blocks for block in range(blocks + 1)):
            bits = [1 << bit for bit in range(low, high)]
            flip_masks = [
                sum(subset)
                for count in range(radius // blocks + 1)
                for subset in combinations(bits, count)
            ]
            mask = np.uint64(sum(bits))
            order = np.argsort(fingerprints & mask)
            self._blocks.append(
                (
                    mask,
                    np.array(flip_masks, np.uint64),
                    fingerprints[order] & mask,
                    order,
                )
            )

    def within_radius(self, queries: np.ndarray) -> np.ndarray:
        """Return (distance, query index, fingerprint index) for each pair within the radius, sorted by distance."""
        matches = []
        for mask, flip_masks, values, order in self._blocks:
            probes = ((queries & mask)[:, None] ^ flip_masks).ravel()
            low = np.searchsorted(values, probes)
            high = np.searchsorted(values, probes, "right")
            query_idx = np.repeat(np.arange(len(probes)) // len(flip_masks), high - low)
            entries = order[concat_ranges(low, high)]
            distances = np.bitwise_count(queries[query_idx] ^ self._prints[entries])
            matches.append(
                np.column_stack((distances, query_idx, entries))[
                    distances <= self._radius
                ]
            )
        return np.unique(np.concatenate(matches), axis=0)


class OverlapIndex:
    """Inverted shingle index that finds items whose weighted overlap with a window is at least ``min_overlap``."""

    def __init__(
        self, items: Shingles, item_indices: np.ndarray, min_overlap: np.ndarray
    ):
        starts = items.bounds[item_indices]
        stops = items.bounds[item_indices + 1]
        hashes = items.hashes[concat_ranges(starts, stops)]
        entries = np.repeat(np.arange(len(item_indices)), stops - starts)
        order = np.lexsort((entries, hashes))
        order = order[run_start_mask(hashes[order], entries[order])]
        self._hashes = hashes[order]
        self._entries = entries[order]
        self._needed = np.maximum(min_overlap, 1)

    def overlapping(
        self, shingles: Shingles, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return (window index, position in ``item_indices``) for each pair that meets the minimum overlap."""
        positions = _union_ranges(starts, stops)
        low, high = (
            np.searchsorted(self._hashes, shingles.hashes[positions], side)
            for side in ("left", "right")
        )
        positions, entries = (
            np.repeat(positions, high - low),
            self._entries[concat_ranges(low, high)],
        )
        total_overlap = np.bincount(
            entries, shingles.characters[positions], len(self._needed)
        )
        order = np.argsort(entries, kind="stable")
        positions, entries, matches = (
            positions[order],
            entries[order],
            [np.empty((0, 2), np.int64)],
        )
        for entry in np.flatnonzero(total_overlap >= self._needed):
            hits = positions[slice(*np.searchsorted(entries, (entry, entry + 1)))]
            start_sums, stop_sums = sizes_to_offsets(shingles.characters[hits])[
                np.searchsorted(hits, (starts, stops))
            ]
            windows = np.flatnonzero(stop_sums - start_sums >= self._needed[entry])
            matches.append(np.column_stack((windows, np.full_like(windows, entry))))
        return np.concatenate(matches)


def _weighted_set(
    shingles: Shingles, start: int, stop: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes, inverse = np.unique(shingles.hashes[start:stop], return_inverse=True)
    return hashes, np.bincount(inverse, shingles.characters[start:stop])


class BenchmarkIndex:
    """Searchable benchmark items and their fingerprints, with one index per item size (shingle count)."""

    def __init__(self, items: pa.Table, config: ContaminationConfig):
        self._rules = config
        self._item_ids = items["item_id"].to_pylist()
        self._items = shingle_texts(
            items["text"].combine_chunks(), config.shingle_words
        )
        offsets = self._items.bounds
        sizes = np.diff(offsets)
        weights = np.diff(sizes_to_offsets(self._items.characters)[offsets])
        self._by_size = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            item_indices = np.flatnonzero(sizes == size)
            batches = np.array_split(
                item_indices, len(item_indices) // _WINDOW_BATCH_SIZE + 1
            )
            fingerprints = np.concatenate(
                [
                    compute_simhashes(self._items, offsets[batch], offsets[batch + 1])
                    for batch in batches
                ]
            )
            min_overlap = np.floor(config.threshold * weights[item_indices])
            if config.radius is None:
                index = OverlapIndex(self._items, item_indices, min_overlap)
            else:
                index = HammingIndex(fingerprints, config.radius, config.blocks)
            self._by_size[size] = item_indices, fingerprints, min_overlap.min(), index

        # Map each shingle to the item sizes it occurs in. A hash-prefix bitmap filters out most other shingles first.
        shingle_sizes = np.repeat(sizes, sizes)
        order = np.lexsort((shingle_sizes, self._items.hashes))
        order = order[run_start_mask(self._items.hashes[order], shingle_sizes[order])]
        self._known_hashes = self._items.hashes[order]
        self._known_sizes = shingle_sizes[order]
        self._may_be_known = np.zeros(2**_PRESENCE_BITS, bool)
        self._may_be_known[self._known_hashes >> (64 - _PRESENCE_BITS)] = True

    def _hits_by_size(self, shingles: Shingles) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each item size with the positions of the shingles that occur in an item of that size."""
        positions = np.flatnonzero(
            self._may_be_known[shingles.hashes >> (64 - _PRESENCE_BITS)]
        )
        low, high = (
            np.searchsorted(self._known_hashes, shingles.hashes[positions], side)
            for side in ("left", "right")
        )
        positions, sizes = (
            np.repeat(positions, high - low),
            self._known_sizes[concat_ranges(low, high)],
        )
        return ((size, positions[sizes == size]) for size in np.unique(sizes).tolist())

    @staticmethod
    def _windows(
        shingles: Shingles, hits: np.ndarray, size: int, min_overlap: float
    ) -> np.ndarray:
        """Return the starts of windows whose hit weight reaches ``min_overlap``. No others can pass verification."""
        prefix_weights = sizes_to_offsets(shingles.characters[hits])
        last_idx = (
            np.searchsorted(prefix_weights, prefix_weights[:-1] + max(min_overlap, 1))
            - 1
        )
        first_hit = hits[last_idx < len(hits)]
        last_hit = hits[last_idx[last_idx < len(hits)]]
        text_idx = np.searchsorted(shingles.bounds, first_hit, "right") - 1
        text_start = shingles.bounds[text_idx]
        text_stop = shingles.bounds[text_idx + 1]
        min_start = np.maximum(last_hit - size + 1, text_start)
        max_start = np.minimum(first_hit, np.maximum(text_stop - size, text_start))
        is_valid = (last_hit < text_stop) & (min_start <= max_start)
        return (
            _union_ranges(min_start[is_valid], max_start[is_valid] + 1)
            if is_valid.any()
            else min_start[:0]
        )

    def _candidates(
        self, shingles: Shingles
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text index, item index, window start, window stop, Hamming distance) for each candidate pair."""
        for size, hits in self._hits_by_size(shingles):
            item_indices, item_fingerprints, min_overlap, index = self._by_size[size]
            all_starts = self._windows(shingles, hits, size, min_overlap)
            for offset in range(0, len(all_starts), _WINDOW_BATCH_SIZE):
                starts = all_starts[offset : offset + _WINDOW_BATCH_SIZE]
                text_indices = np.searchsorted(shingles.bounds, starts, "right") - 1
                stops = np.minimum(starts + size, shingles.bounds[text_indices + 1])
                fingerprints = compute_simhashes(shingles, starts, stops)
                if self._rules.radius is None:
                    pairs = index.overlapping(shingles, starts, stops)
                    distances = np.bitwise_count(
                        fingerprints[pairs[:, 0]] ^ item_fingerprints[pairs[:, 1]]
                    )
                    sorted_candidates = np.unique(
                        np.column_stack((distances, pairs)), axis=0
                    )
                else:
                    sorted_candidates = index.within_radius(fingerprints)
                distances, windows, entries = sorted_candidates.T
                columns = (
                    text_indices[windows],
                    item_indices[entries],
                    starts[windows],
                    stops[windows],
                    distances,
                )
                yield from zip(*(column.tolist() for column in columns))

    def search(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Return the most similar verified window for each matching (document, item) pair."""
        shingles = shingle_texts(rows["text"], self._rules.shingle_words)
        doc_ids = rows["doc_id"].to_pylist()
        best_matches: dict[tuple[int, int], tuple] = {}
        for text_idx, item_idx, start, stop, distance in self._candidates(shingles):
            best_similarity = best_matches.get((text_idx, item_idx), (0,))[-1]
            if best_similarity == 1:
                continue
            window_set = _weighted_set(shingles, start, stop)
            item_set = _weighted_set(
                self._items, *self._items.bounds[item_idx : item_idx + 2]
            )
            intersection = weighted_intersection(*window_set, *item_set)
            similarity = intersection / (
                window_set[1].sum() + item_set[1].sum() - intersection
            )
            if similarity >= self._rules.threshold and similarity > best_similarity:
                first_word = start - int(shingles.bounds[text_idx])
                best_matches[text_idx, item_idx] = (
                    doc_ids[text_idx],
                    self._item_ids[item_idx],
                    first_word,
                    distance,
                    similarity,
                )
        return pa.RecordBatch.from_pylist(
            [dict(zip(_MATCH_SCHEMA.names, match)) for match in best_matches.values()],
            _MATCH_SCHEMA,
        )


def _search_benchmark_shard(
    texts: DataFrame, items: pa.Table, config: ContaminationConfig
) -> DataFrame:
    get_index = cache_per_worker(texts.sparkSession, BenchmarkIndex, items, config)

    def search_batches(batches: Batches) -> Batches:
        return map(get_index().search, slice_batches(batches))

    return materialize(
        texts.mapInArrow(search_batches, from_arrow_schema(_MATCH_SCHEMA))
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the best window for each matching ``doc_id`` and ``item_id`` pair.

    Each row has the window's ``first_word`` (zero-based), Hamming ``distance`` and ``similarity``.

    Matching ignores case, whitespace and punctuation around words. A text shorter than an item is treated as a single
    window. An item with fewer words than a shingle matches only a text that consists of that item. Texts and items
    that are null or have no words never match, items are deduplicated, and other columns are ignored. Empty input
    returns no rows.
    """
    texts = select_id_and_text(docs)
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), sanitize_text().alias("text")
    ).distinct()
    items = running_total(
        items, [], ["item_id", "text"], F.octet_length("text") + 8, "end"
    )
    items = materialize(
        items.select(
            "item_id", "text", F.floor(F.col("end") / PART_BYTES).alias("part")
        )
    )
    shard_ids = [row.part for row in items.select("part").distinct().collect()]
    matches = [
        _search_benchmark_shard(
            texts, items.where(F.col("part") == shard_id).toArrow(), config
        )
        for shard_id in shard_ids
    ]
    return (
        reduce(DataFrame.union, matches)
        if matches
        else docs.sparkSession.createDataFrame(_MATCH_SCHEMA.empty_table())
    )


def _leaks_by_document(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> SkewedJoinLookup:
    best_item_id = F.min_by("item_id", F.struct(-F.col("similarity"), "item_id"))
    grouped_leaks = find_leaks(docs, benchmark, config).groupBy("doc_id")
    aggregates = alias_columns(
        n_items=F.count_distinct("item_id"),
        item_id=best_item_id,
        similarity=F.max("similarity"),
    )
    return SkewedJoinLookup(grouped_leaks.agg(*aggregates), ["doc_id"])


def _attach_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig,
    passthrough_df: DataFrame,
) -> DataFrame:
    """Pack the columns of ``passthrough_df`` into a ``row`` struct and left-join each document's leak summary.

    The join key is a hash of ``doc_id`` and ``text``, because ``doc_id`` may be null.
    """
    join_key = F.xxhash64(F.col("doc_id").cast("long"), sanitize_text()).alias("doc_id")
    leaks = _leaks_by_document(docs.select(join_key, "text"), benchmark, config)
    return left_join_prefiltered(leaks, docs.select(join_key, pack_row(passthrough_df)))


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match's ``item_id`` and ``similarity`` per row.

    Ties are broken by smallest ``item_id``. Each row is evaluated on its own text, even if its ``doc_id`` is null or
    duplicated.
    """
    result_columns = {
        "contaminated": F.isnotnull("similarity"),
        "n_items": F.coalesce("n_items", F.lit(0)),
        "item_id": F.col("item_id"),
        "similarity": F.col("similarity"),
    }
    return unpack_row(
        _attach_leaks(docs, benchmark, config, docs.select("doc_id")), result_columns
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows that match no benchmark item, preserving all columns."""
    return unpack_row(
        _attach_leaks(docs, benchmark, config, docs).where(F.isnull("similarity")), {}
    )
