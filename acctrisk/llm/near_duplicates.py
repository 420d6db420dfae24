"""Near-duplicate detection using LSH over SetSketches, a likelihood filter and exact Jaccard verification.

Documents with identical shingle sets are deduplicated first. The rest share a bucket if they match on a band of
registers. Each bucket is searched in two rounds, so the cost of a large near-duplicate cluster is roughly linear:

1. A few probe documents are compared with all members, which connects most of the cluster.
2. Members still outside the bucket's largest connected component are compared with members of other components.

If many members remain outside, as with pages generated from one template, the second round would compare nearly all
pairs. Such oversized buckets are first split by their members' rare shingles (see ``rare_shingles``).

No edge that would change a component is skipped. All rounds run in tiles of bounded size, and tasks only emit pairs
that the sketches cannot rule out.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from acctrisk.errors import InputError
from acctrisk.llm import set_sketch
from acctrisk.llm.arrays import (
    slice_by_weight,
    expand_counts,
    map_arrow_batches,
    map_text_chunks,
    to_list_array,
    run_ends,
    run_starts,
    flatten_list_array,
)
from acctrisk.llm.bloom import split_by_bloom_filter
from acctrisk.llm.components import contract_to_stars
from acctrisk.llm.corpus import deduplicate_by_id, staged, exclude_documents
from acctrisk.llm.rare_shingles import build_prefix_buckets
from acctrisk.llm.set_sketch import NUM_REGISTERS
from acctrisk.llm.words import Words
from acctrisk.operators.joins import lookup
from acctrisk.operators.ordering import with_running_totals

# Tuning parameters that affect performance but not results: probes per bucket, unmatched members above which a bucket
# is split, documents per tile side, and shingles per text block, including a fixed overhead per document. Repetitive
# text has few distinct shingles, so it is weighted by byte length instead.
PROBES = 16
CROWD = 64
LANE_DOCS = 512
BLOCK_SHINGLES = 400_000
_DOC_SHINGLES = 300
_SHINGLE_BYTES = 16
_PAIRS_AT_ONCE = 20_000
# Sentinel band index for rare-shingle buckets.
_NO_BAND = -1


def find_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Cluster near-duplicates, returning ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``similarity``. ``component_id``
    is the smallest ``doc_id`` in the connected component. Text is split on ASCII whitespace, with A-Z lowercased.
    Text shorter than a shingle counts as one shingle; null or blank text has none and never matches. There are no
    false positives, and the false negative rate at the threshold is at most about 1 in 100,000. Input first goes
    through ``deduplicate_by_id``, and other columns are ignored. Text is never truncated, and empty input gives an
    empty result.
    """
    if not (0.1 <= similarity <= 1 and shingle_words >= 1):
        raise InputError(
            "the similarity must be from 0.1 to 1, and a shingle must have at least one word"
        )
    texts = deduplicate_by_id(docs).select("doc_id", "text")
    sketches = staged(_compute_sketches(texts, shingle_words))
    agg_exprs = [first(name).alias(name) for name in ("n_shingles", "registers")] + [
        F.max("weight").alias("weight")
    ]
    distinct_sketches = (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *agg_exprs)
    )
    distinct_sketches = staged(distinct_sketches)

    candidates = staged(
        _find_lsh_candidates(distinct_sketches, set_sketch.band_width(similarity))
    )
    prefiltered_texts, _ = split_by_bloom_filter(texts, candidates, "doc_id")
    candidate_texts = staged(prefiltered_texts.join(candidates, "doc_id", "left_semi"))

    def find_edges(members: DataFrame) -> DataFrame:
        return _confirmed(
            staged(_find_candidate_pairs(members, similarity)),
            candidate_texts,
            similarity,
            shingle_words,
        )

    components = contract_to_stars(find_edges(_select_first_round_probes(candidates)))
    pending = _select_second_round_probes(
        candidates.select("doc_id", inline("buckets")).filter(~_is_first_probe()),
        components,
    )
    is_oversized = col("n_probes") > CROWD
    if not pending.filter(is_oversized).isEmpty():
        oversized_bucket_texts = candidate_texts.join(
            pending.filter(is_oversized).select("doc_id").distinct(), "doc_id"
        )
        prefix_buckets = build_prefix_buckets(
            _compute_shingles(oversized_bucket_texts, shingle_words), similarity
        ).withColumn("band", lit(_NO_BAND))
        components = contract_to_stars(
            components.unionByName(
                find_edges(
                    _select_min_id_probes(prefix_buckets).join(candidates, "doc_id")
                )
            )
        )
        unresolved = pending.filter(~is_oversized).unionByName(
            prefix_buckets.filter(~col("is_smallest")), allowMissingColumns=True
        )
        pending = _select_second_round_probes(unresolved, components)
    if not pending.isEmpty():
        components = contract_to_stars(
            components.unionByName(find_edges(pending.join(candidates, "doc_id")))
        )

    component = coalesce("root", "doc_id")
    roots_by_digest = distinct_sketches.join(components, "doc_id", "left").select(
        "digest", component.alias("root")
    )
    return lookup(
        sketches.drop("registers", "weight"), roots_by_digest, "digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicates`` component, preserving its columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, find_near_duplicates(docs, similarity, shingle_words).filter(~col("kept"))
    )


def _shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles."""
    words = Words(texts, fold_case=True)
    lengths = np.clip(words.counts, 1, length).tolist()
    hashes_by_length = {n: words.gram_hashes(n) for n in set(lengths)}
    bounds = zip(lengths, words.first, words.first[1:])
    sorted_hashes = (
        np.sort(hashes_by_length[n][start : end - n + 1]) for n, start, end in bounds
    )
    return [
        np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
        for values in sorted_hashes
    ]


def _compute_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_chunk(chunk: pa.RecordBatch):
        sets = _shingle_sets(chunk["text"], shingle_words)
        return chunk["doc_id"], to_list_array(
            [*map(len, sets)], np.concatenate(sets).view(np.int64)
        )

    return map_text_chunks(texts, shingle_chunk, "doc_id long, shingles array<long>")


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_chunk(chunk: pa.RecordBatch):
        sets = _shingle_sets(chunk["text"], shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        registers = set_sketch.sketch(
            np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets), len(sets)
        )
        digests = [
            hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
        ]
        weights = np.maximum(
            sizes,
            pc.binary_length(chunk["text"]).fill_null(0).to_numpy() // _SHINGLE_BYTES,
        )
        return (
            chunk["doc_id"],
            sizes,
            weights + _DOC_SHINGLES,
            digests,
            [row.tobytes() for row in registers],
        )

    return map_text_chunks(
        texts,
        sketch_chunk,
        "doc_id long, n_shingles long, weight long, digest binary, registers binary",
    )


def _find_lsh_candidates(sketches: DataFrame, width: int) -> DataFrame:
    """Return the sketches that share an LSH band with another, with their shared ``buckets`` and text ``block``.

    Blocks are assigned in order of the smallest id in any of a document's buckets, so most pairs fall in one block.
    """
    starts = range(1, NUM_REGISTERS - width + 2, width)
    bands = array(
        *(
            xxhash64(lit(start), substring("registers", start, width))
            for start in starts
        )
    )
    entries = sketches.select("doc_id", posexplode(bands).alias("band", "bucket"))
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.min("doc_id").alias("anchor")
    )
    buckets = staged(buckets.filter(col("size") > 1))
    prefiltered_entries, _ = split_by_bloom_filter(entries, buckets, "bucket")
    bucket_list = collect_list(struct("band", "bucket", "size")).alias("buckets")
    buckets_by_doc = (
        lookup(staged(prefiltered_entries), buckets, "bucket")
        .groupBy("doc_id")
        .agg(bucket_list, F.min("anchor").alias("anchor"))
    )
    candidates = with_running_totals(
        staged(sketches.join(buckets_by_doc, "doc_id")),
        [],
        ["anchor", "doc_id"],
        sums={"filled": "weight"},
    )
    block = floor(col("filled") / BLOCK_SHINGLES).alias("block")
    return candidates.select("doc_id", "n_shingles", "registers", "buckets", block)


def _is_first_probe() -> Column:
    return pmod(xxhash64("bucket", "doc_id"), ceil(col("size") / PROBES)) == 0


def _select_first_round_probes(candidates: DataFrame) -> DataFrame:
    """Flag about ``PROBES`` members per bucket as probes. Small buckets use all members and need no second round."""
    members = candidates.select("*", inline("buckets"))
    n_others = when(col("size") > PROBES, col("size")).otherwise(0)
    probe_cols = {
        "component": col("doc_id"),
        "probe": _is_first_probe(),
        "n_probes": lit(PROBES),
        "n_others": n_others,
    }
    return members.withColumns(probe_cols)


def _select_min_id_probes(members: DataFrame) -> DataFrame:
    """Flag the member with the smallest id as the only probe in each rare-shingle bucket."""
    probe_cols = {
        "component": "doc_id",
        "probe": "is_smallest",
        "n_probes": "1",
        "n_others": "size",
    }
    return members.withColumns(
        {name: expr(value) for name, value in probe_cols.items()}
    )


def _select_second_round_probes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, flagging those outside the largest as probes."""
    component = coalesce("root", "doc_id").alias("component")
    members = staged(
        members.join(components, "doc_id", "left").select(
            "doc_id", "band", "bucket", component
        )
    )
    component_sizes = members.groupBy("bucket", "component").count().groupBy("bucket")
    unresolved_buckets = component_sizes.agg(
        max_by("component", "count").alias("largest"),
        F.max("count").alias("n_others"),
        (F.sum("count") - F.max("count")).alias("n_probes"),
    ).filter(col("n_probes") > 0)
    return lookup(members, staged(unresolved_buckets), "bucket").withColumn(
        "probe", col("component") != col("largest")
    )


def _find_candidate_pairs(members: DataFrame, similarity: float) -> DataFrame:
    """Compare each bucket's probes with all its members and return candidate pairs grouped by block pair.

    Each bucket is hash-partitioned into lanes, with the probe lanes first. A tile pairs a probe lane with any one lane.
    """
    probe_lanes, other_lanes = (
        ceil(col(count_col) / LANE_DOCS) for count_col in ("n_probes", "n_others")
    )
    is_probe = col("probe")
    doc_hash = xxhash64("doc_id")
    lane = col("lane")
    assigned_lane = when(is_probe, pmod(doc_hash, probe_lanes)).otherwise(
        probe_lanes + pmod(doc_hash, other_lanes)
    )
    paired_lane = explode(
        sequence(lit(0), probe_lanes + when(is_probe, other_lanes).otherwise(0) - 1)
    )
    member = struct("lane", "doc_id", "component", "block", "n_shingles", "registers")
    tiles = (
        members.withColumn("lane", assigned_lane)
        .withColumn("facing", paired_lane)
        .groupBy(
            "bucket",
            "band",
            least(lane, "facing").alias("low"),
            greatest(lane, "facing").alias("high"),
        )
        .agg(sort_array(collect_list(member)).alias("members"))
    )
    schema = "low_block long, high_block long, firsts array<long>, seconds array<long>"
    return map_arrow_batches(
        tiles, lambda batch: _compare_tiles(batch, similarity), schema
    )


def _compare_tiles(tiles: pa.RecordBatch, similarity: float) -> Iterator[tuple]:
    tile, members = flatten_list_array(tiles["members"])
    lane, doc_id, component, block, size = (
        members.field(i).to_numpy() for i in range(5)
    )
    registers = np.frombuffer(
        b"".join(members.field("registers").to_pylist()), np.uint8
    ).reshape(-1, NUM_REGISTERS)
    band, low, high = (tiles[name].to_numpy()[tile] for name in ("band", "low", "high"))
    width = set_sketch.band_width(similarity)

    # Pair each member with the rest of its tile, starting at the next member in a one-lane tile, else at the next lane.
    lane_starts = run_starts(tile, lane)
    positions = np.arange(len(tile))
    next_lane = run_ends(lane_starts, len(tile))[
        np.searchsorted(lane_starts, positions, "right") - 1
    ]
    right_start = np.where(low == high, positions + 1, next_lane)
    n_pairs = np.searchsorted(tile, tile, "right") - right_start

    for batch_slice in slice_by_weight(n_pairs, _PAIRS_AT_ONCE):
        left_idx, offset = expand_counts(n_pairs[batch_slice])
        pairs = np.stack(
            [batch_slice.start + left_idx, right_start[batch_slice][left_idx] + offset]
        )
        passes_size_filter = _meets_threshold(
            size[pairs].min(axis=0), size[pairs].max(axis=0), similarity
        )
        pairs = pairs[
            :, passes_size_filter & (component[pairs[0]] != component[pairs[1]])
        ]
        # A pair that shares several bands is evaluated only in the first.
        bands = registers[pairs, : NUM_REGISTERS // width * width].view(f"S{width}")
        pairs = pairs[
            :,
            ((bands[0] == bands[1]).argmax(axis=1) == band[pairs[0]])
            | (band[pairs[0]] == _NO_BAND),
        ]
        pairs = pairs[
            :,
            set_sketch.may_meet_threshold(
                *registers[pairs], size[pairs[0]] / size[pairs].sum(axis=0), similarity
            ),
        ]
        block_pairs = np.sort(block[pairs], axis=0)
        order = np.lexsort(block_pairs)
        group_starts = run_starts(*block_pairs[:, order])
        counts = run_ends(group_starts, len(order)) - group_starts
        yield *block_pairs[:, order[group_starts]], *(
            to_list_array(counts, ids) for ids in doc_id[pairs[:, order]]
        )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: float, shingle_words: int
) -> DataFrame:
    """Verify ``pairs`` and return edges spanning the true matches. Each text is shuffled once per paired block."""
    block_keys = ["low_block", "high_block"]
    required_ids = pairs.select(
        *block_keys, explode(array_union("firsts", "seconds")).alias("doc_id")
    ).distinct()

    def verify_pairs(candidate_pairs: pa.Table, docs: pa.Table) -> pa.Table:
        docs = docs.sort_by("doc_id")
        doc_id = docs["doc_id"].to_numpy()
        endpoints = (
            np.searchsorted(doc_id, candidate_pairs[side].combine_chunks().flatten())
            for side in ("firsts", "seconds")
        )
        roots = doc_id[
            _find_component_roots(
                _shingle_sets(docs["text"], shingle_words), *endpoints, similarity
            )
        ]
        return pa.table({"doc_id": doc_id, "root": roots}).filter(roots != doc_id)

    grouped_texts = (
        required_ids.join(texts, "doc_id")
        .toDF("doc_id", "low", "high", "text")
        .groupBy("low", "high")
    )
    return (
        pairs.groupBy(*block_keys)
        .cogroup(grouped_texts)
        .applyInArrow(verify_pairs, "doc_id long, root long")
    )


def _find_component_roots(
    sets: list[np.ndarray],
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    similarity: float,
) -> np.ndarray:
    """Return the smallest index in each set's connected component, using only pairs that meet the Jaccard threshold."""
    sizes = np.array([len(shingles) for shingles in sets])
    roots = np.arange(len(sets))
    order = np.argsort(left_indices)
    group_starts = run_starts(left_indices[order])
    for left, candidates in zip(
        left_indices[order[group_starts]],
        np.split(right_indices[order], group_starts[1:]),
    ):
        candidates = candidates[roots[candidates] != roots[left]]
        if len(candidates):
            candidate_shingles = np.concatenate(
                [sets[candidate] for candidate in candidates]
            )
            is_shared = (
                sets[left].take(
                    np.searchsorted(sets[left], candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            n_shared = np.add.reduceat(
                is_shared,
                np.cumsum(sizes[candidates]) - sizes[candidates],
                dtype=np.int64,
            )
            matches = candidates[
                _meets_threshold(
                    n_shared, sizes[left] + sizes[candidates] - n_shared, similarity
                )
            ]
            roots_to_merge = roots[np.append(matches, left)]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots


def _meets_threshold(
    numerator: np.ndarray, denominator: np.ndarray, threshold: float
) -> np.ndarray:
    """Check ``numerator / denominator >= threshold`` in integer arithmetic, rounding the threshold to six decimals."""
    return numerator * 1_000_000 >= denominator * round(threshold * 1_000_000)
