"""Near-duplicate detection by an exact Jaccard self-join on word shingles, using signature trees.

A single tree over the whole corpus would not prune, because the bitmaps of its upper nodes saturate. Instead, Spark
builds many small trees and compares only those that can contain a similar pair (an edge). No step drops a true match:

1. A sketch of shingle frequencies proves most shingles unique. They count towards a set's size but cannot overlap, so a
   document with too many of them has no match. Documents with the same size and the same remaining shingles form an
   equivalence class (``kind``) and are processed as one set, so exact duplicates and templated pages add no cost.
2. The classes are sorted by MinHash, which co-locates similar ones, and partitioned into *tiles* of bounded size.
3. Similar sets share one of their rarest few shingles (the prefix filter). Each set is compared with its own tile, and
   probes every other tile that has one of those shingles.
4. Comparing a tile pair builds a signature tree for each side and traverses both together. It returns the edge count of
   each set and a spanning forest, never the pairs themselves.

A large cluster of *distinct* near duplicates spans many tiles, whose comparisons are distributed over all tasks. When
edges are counted, the comparisons grow quadratically with the number of tiles, as the edges do. When only components
are needed, tiles already connected by a first pass are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricroll.cluster import checkpoint_df
from metricroll.llm.arrays import (
    TokenizedTexts,
    list_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    window_hashes,
)
from metricroll.llm.columns import document_key, filter_documents_by_key, text_or_empty
from metricroll.llm.components import connected_components, find_local_roots
from metricroll.llm.letters import answers
from metricroll.llm.signature_tree import build_leaves, find_similar_pairs
from metricroll.llm.sketch import BLOCK_BYTES, Blocks

TILE_SHINGLES = 1 << 17
# Minimum weight of a set in a tile. This bounds the sets per tile, and therefore the pairs per comparison.
LEAST_WEIGHT = 128
# Adjacent tiles are coalesced when the average fill ratio is below this value.
LEAST_TILE_SHARE = 1 / 8
# A first pass is worthwhile once the sets that share a prefix shingle would fill more than this many tiles.
CROWDED_TILES = 8

_KINDS = "kind binary, size long, shared array<long>, n_rows long, members array<struct<doc_id: long, text_hash: long>>"
_DOCUMENT = ("doc_id", "text_hash")
_SIMILAR_TOGETHER = ("min_hash", "size", "kind")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    block_bytes: int = BLOCK_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words`` words is a single
    shingle. Shingles are compared by 64-bit hash. The threshold check uses integer arithmetic, so exact ties match.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``n_shingles``, ``n_links`` (the number of other matching
    rows, only with ``count_links``), and ``component_id`` (the smallest id in the row's connected component, including
    its own). A text that is null or has no words has no shingles and no matches. Duplicate rows match like any other
    copies, however many there are. Rows with a null id also match, but ``component_id`` is null only if the component
    has no other id. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(
        document_key().alias("key"), text_or_empty().alias("text")
    ).select("key.*", "text")
    blocks = Blocks.deal(texts.withColumn("n_rows", F.lit(1)), block_bytes)
    if was_skewed := blocks.is_lopsided:
        distinct = texts.groupBy(*_DOCUMENT).agg(
            F.first("text").alias("text"), F.count("*").alias("n_rows")
        )
        blocks = Blocks.deal(checkpoint_df(distinct), block_bytes)
    classes = checkpoint_df(_group_sets_per_block(blocks, shingle_words, ratio))
    sets = _assign_tiles(
        _distinct_candidate_sets(classes), _SIMILAR_TOGETHER, tile_shingles
    )
    sets = _coalesce_small_tiles(
        checkpoint_df(sets.withColumn("node", F.monotonically_increasing_id())),
        tile_shingles,
    )
    edges = (
        _find_all_edges(sets, ratio)
        if count_links
        else _find_spanning_edges(sets, ratio, tile_shingles)
    )

    rows = (
        classes.drop("shared")
        .join(_summarize_components(sets, edges, ratio), "kind", "left")
        .select("*", F.inline("members"))
    )
    components = rows.select(
        *_DOCUMENT,
        F.col("size").alias("n_shingles"),
        *([F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )
    return _expand_to_input_rows(texts, components) if was_skewed else components


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one unchanged row per ``find_near_duplicates`` component: the document with the smallest id."""
    components = find_near_duplicates(docs, shingle_words, threshold, count_links=False)
    return filter_documents_by_key(docs, components.filter("doc_id <=> component_id"))


def _expand_to_input_rows(texts: DataFrame, components: DataFrame) -> DataFrame:
    """Join each distinct document's result back to its input rows. Adaptive execution splits skewed keys."""
    key = F.struct(*_DOCUMENT).alias("key")
    return (
        texts.select(key)
        .join(checkpoint_df(components.select(key, "*")), "key", "left")
        .drop("key")
    )


def _shingle_sets(block: pa.Table, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles, concatenated into one array, and the count per text."""
    words = TokenizedTexts.of(pc.ascii_lower(block["text"]))
    widths = np.minimum(words.counts, shingle_words)
    n_windows = np.where(widths > 0, words.counts - widths + 1, 0)
    text_idx = segment_ids(n_windows)
    shingles = window_hashes(
        words.hashes(), concat_ranges(words.first[:-1], n_windows), widths[text_idx]
    )
    for text_shingles in np.split(shingles, n_windows.cumsum()):
        text_shingles.sort()
    is_first = run_start_mask(text_idx, shingles)
    return shingles[is_first], np.bincount(text_idx[is_first], minlength=len(block))


def _group_sets_per_block(
    blocks: Blocks, shingle_words: int, ratio: Fraction
) -> DataFrame:
    """Return one row per block and equivalence class.

    ``shared`` holds the shingles that may overlap, rarest first. It is empty if they are too few to meet the threshold.
    """

    def extract_sketch_keys(block: pa.Table) -> np.ndarray:
        shingles, sizes = _shingle_sets(block, shingle_words)
        # A text that represents several rows has no unique shingles, so count them twice.
        return np.append(
            shingles, shingles[np.repeat(block["n_rows"].to_numpy() > 1, sizes)]
        )

    def group_into_classes(block: pa.Table, estimates: pa.Table) -> pa.Table:
        shingles, sizes = _shingle_sets(block, shingle_words)
        frequency = answers(estimates)[np.unique(shingles, return_inverse=True)[1]]
        text_idx = segment_ids(sizes)
        n_shared = np.bincount(text_idx[frequency > 0], minlength=len(sizes))
        n_shared[n_shared * ratio.denominator < sizes * ratio.numerator] = 0
        shared_idx = np.flatnonzero((frequency > 0) & (n_shared[text_idx] > 0))
        shared = shingles[
            shared_idx[np.lexsort((frequency[shared_idx], text_idx[shared_idx]))]
        ].view(np.int64)

        shared_by_text = np.split(shared, n_shared.cumsum())
        digests = [
            xxhash.xxh3_128_digest(hashes, size)
            for hashes, size in zip(shared_by_text, sizes.tolist())
        ]
        classes = pa.array(digests, pa.binary()).dictionary_encode()
        order = np.argsort(classes.indices.to_numpy())
        offsets = sizes_to_offsets(np.bincount(classes.indices.to_numpy()))
        members = block.select(_DOCUMENT).take(order).to_struct_array().combine_chunks()
        representatives = order[offsets[:-1]]
        return pa.table(
            {
                "kind": classes.dictionary,
                "size": sizes[representatives],
                "shared": list_array(shared, sizes_to_offsets(n_shared)).take(
                    representatives
                ),
                "n_rows": np.add.reduceat(
                    block["n_rows"].to_numpy()[order], offsets[:-1], dtype=np.int64
                ),
                "members": list_array(members, offsets),
            }
        )

    return blocks.visit(
        blocks.estimate(extract_sketch_keys), group_into_classes, _KINDS
    )


def _distinct_candidate_sets(classes: DataFrame) -> DataFrame:
    """Return one row per equivalence class that may have a match."""
    return (
        classes.filter(F.size("shared") > 0)
        .groupBy("kind", "size")
        .agg(
            F.first("shared").alias("shared"),
            F.sum("n_rows").alias("n_members"),
            F.min(F.array_min("members.doc_id")).alias("least_id"),
        )
        .withColumn("min_hash", F.array_min("shared"))
    )


def _assign_tiles(
    sets: DataFrame, sort_cols: Sequence[str], tile_shingles: int
) -> DataFrame:
    """Add a ``tile`` id that groups consecutive sets up to a weight limit. An oversized set gets its own tile."""

    def add_tile_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = TaskContext.get().partitionId() << 32
        load = 0
        for batch in batches:
            tiles = []
            for weight in np.maximum(
                pc.list_value_length(batch["shared"]).to_numpy(), LEAST_WEIGHT
            ).tolist():
                tile, load = (
                    (tile, load + weight)
                    if load + weight <= tile_shingles
                    else (tile + 1, weight)
                )
                tiles.append(tile)
            yield batch.append_column("tile", pa.array(tiles, pa.int64()))

    schema = StructType(sets.schema.fields[:]).add("tile", "long")
    return (
        sets.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(add_tile_ids, schema)
    )


def _coalesce_small_tiles(sets: DataFrame, tile_shingles: int) -> DataFrame:
    """Merge underfilled tiles from adjacent partitions.

    Tiles end at partition boundaries, so a few sets spread over many partitions would cause many unnecessary probes.
    """
    weight, n_tiles = sets.agg(
        F.sum(F.greatest("size", F.lit(LEAST_WEIGHT))), F.approx_count_distinct("tile")
    ).first()
    merge_factor = max(
        1, round(LEAST_TILE_SHARE * tile_shingles * n_tiles / (weight or 1))
    )
    return sets.withColumn(
        "tile",
        F.expr(
            f"shiftleft(shiftright(tile, 32) div {merge_factor}, 32) + tile % {1 << 32}"
        ),
    )


def _find_all_edges(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Compare all candidate tile pairs, counting every edge exactly once."""
    prefix_index = _build_prefix_index(sets, "node", ratio)
    return _hold_meetings(
        sets, _find_candidate_tiles(prefix_index, prefix_index, ratio), ratio
    )


def _find_spanning_edges(
    sets: DataFrame, ratio: Fraction, tile_shingles: int
) -> DataFrame:
    """Find enough edges to produce the same connected components as ``_find_all_edges``.

    If any prefix shingle is a hot key, a first pass compares each tile only with the first tile that shares a shingle.
    The sets are then re-tiled by the resulting components, and a second pass skips comparisons within a component.
    """
    prefix_index = _build_prefix_index(sets, "node", ratio)
    weight = F.sum(F.size("nodes") * F.greatest("greatest", F.lit(LEAST_WEIGHT)))
    shingle_stats = prefix_index.groupBy("shingle").agg(
        weight.alias("weight"), F.min("tile").alias("tile")
    )
    if shingle_stats.filter(F.col("weight") > CROWDED_TILES * tile_shingles).isEmpty():
        return _hold_meetings(
            sets, _find_candidate_tiles(prefix_index, prefix_index, ratio), ratio
        )

    first_tiles = prefix_index.join(shingle_stats, ["shingle", "tile"], "left_semi")
    probes = (
        _find_candidate_tiles(prefix_index, first_tiles, ratio)
        .union(_find_candidate_tiles(first_tiles, prefix_index, ratio))
        .distinct()
    )
    edges = _hold_meetings(sets, probes, ratio)
    labelled = (
        sets.drop("tile")
        .join(_label_components(edges), "node", "left")
        .withColumn("label", F.coalesce("label", "node"))
    )
    sets = checkpoint_df(
        _assign_tiles(labelled, ["label", *_SIMILAR_TOGETHER], tile_shingles)
    )
    prefix_index = _build_prefix_index(sets, "label", ratio)
    return edges.union(
        _hold_meetings(sets, _find_cross_label_candidates(prefix_index, ratio), ratio)
    )


def _meets_jaccard_threshold(overlap: Column, union: Column, ratio: Fraction) -> Column:
    return overlap.cast("long") * ratio.denominator >= union * ratio.numerator


def _build_prefix_index(sets: DataFrame, label: str, ratio: Fraction) -> DataFrame:
    """Build an inverted index on each set's prefix, i.e. its rarest shingles.

    Returns one row per tile and ``shingle``, with the ``nodes``, their size range, and their label if they all agree.
    """
    min_overlap = F.expr(
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    )
    prefix = F.slice("shared", 1, (F.size("shared") - min_overlap + 1).cast("int"))
    return checkpoint_df(
        sets.withColumn("shingle", F.explode(prefix))
        .groupBy("shingle", "tile")
        .agg(
            F.collect_list("node").alias("nodes"),
            F.min("size").alias("least"),
            F.max("size").alias("greatest"),
            F.when(F.min(label) == F.max(label), F.min(label)).alias("label"),
        )
    )


def _find_candidate_tiles(
    probe_index: DataFrame,
    target_index: DataFrame,
    ratio: Fraction,
    on: Sequence[str] = ("shingle",),
) -> DataFrame:
    """Pair each ``node`` with every other tile (``host``) where sets of a compatible size share a prefix shingle."""
    target_index = target_index.select(*on, "tile", "least", "greatest").toDF(
        *on, "host", "host_least", "host_greatest"
    )
    return (
        probe_index.join(target_index, list(on))
        .filter(F.col("tile") != F.col("host"))
        .filter(_meets_jaccard_threshold(F.col("greatest"), F.col("host_least"), ratio))
        .filter(_meets_jaccard_threshold(F.col("host_greatest"), F.col("least"), ratio))
        .groupBy("tile", "host")
        .agg(F.array_distinct(F.flatten(F.collect_set("nodes"))).alias("nodes"))
        .select(F.explode("nodes").alias("node"), "host")
    )


def _find_cross_label_candidates(prefix_index: DataFrame, ratio: Fraction) -> DataFrame:
    """Run ``_find_candidate_tiles`` on index entries with different labels, without generating same-label pairs."""
    prefix_index = prefix_index.withColumn(
        "side",
        F.struct("label", F.when(F.isnull("label"), F.col("tile")).alias("mixed")),
    )
    join_keys = prefix_index.select("shingle", "side").distinct()
    probe_index = (
        prefix_index.withColumnRenamed("side", "own")
        .join(join_keys, "shingle")
        .filter("own != side")
    )
    return _find_candidate_tiles(
        probe_index, prefix_index, ratio, on=("shingle", "side")
    )


def _hold_meetings(sets: DataFrame, visits: DataFrame, ratio: Fraction) -> DataFrame:
    """Compare each set with its own tile and with its candidate tiles in ``visits``.

    Returns one row per tile pair and matched ``node``, with the number of documents it matches in that pair
    (``n_links``) and the ``root`` of its local component.
    """

    def compare_tile_pair(
        tile_pair: tuple[pa.Scalar, ...], candidates: pa.Table
    ) -> pa.Table:
        candidates = candidates.sort_by(
            [("tile", "ascending"), ("size", "ascending"), ("node", "ascending")]
        )
        a, b = _find_similar_row_pairs(
            candidates, tile_pair[0].as_py(), tile_pair[1].as_py(), ratio
        )
        nodes = candidates["node"].to_numpy()
        n_members = candidates["n_members"].to_numpy()
        n_links = np.bincount(a, n_members[b], len(nodes)) + np.bincount(
            b, n_members[a], len(nodes)
        )
        roots = find_local_roots(len(nodes), a, b)
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, roots, nodes)
        return pa.table(
            {
                "node": nodes,
                "root": min_nodes[roots],
                "n_links": n_links.astype(np.int64),
            }
        ).filter(n_links > 0)

    candidates = sets.select("node", "tile", "size", "n_members", "shared")
    candidates = candidates.withColumn("host", F.col("tile")).unionByName(
        candidates.join(visits, "node")
    )
    keyed = candidates.withColumns(
        {"low": F.least("tile", "host"), "high": F.greatest("tile", "host")}
    )
    return checkpoint_df(
        keyed.groupBy("low", "high").applyInArrow(
            compare_tile_pair, "node long, root long, n_links long"
        )
    )


def _find_similar_row_pairs(
    candidates: pa.Table, low: int, high: int, ratio: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of similar pairs: within one tile if ``low == high``, otherwise across the two tiles."""
    shared = candidates["shared"].combine_chunks()
    sizes = candidates["size"].to_numpy()
    row = segment_ids(pc.list_value_length(shared).to_numpy())
    _, token, token_counts = np.unique(
        shared.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    has_bit = token_counts > 1
    row = row[has_bit[token]]
    bit = (has_bit.cumsum() - 1)[token[has_bit[token]]]
    n_bits = has_bit.sum()
    if low == high:
        return find_similar_pairs(build_leaves(row, bit, sizes, n_bits), None, ratio)
    n_left = int(np.count_nonzero(candidates["tile"].to_numpy() == low))
    split = np.searchsorted(row, n_left)
    left = build_leaves(row[:split], bit[:split], sizes[:n_left], n_bits)
    a, b = find_similar_pairs(
        left,
        build_leaves(row[split:] - n_left, bit[split:], sizes[n_left:], n_bits),
        ratio,
    )
    return a, b + n_left


def _label_components(edges: DataFrame) -> DataFrame:
    return connected_components(
        edges.filter("node != root").select("node", "root").toDF("a", "b")
    )


def _summarize_components(
    sets: DataFrame, edges: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for the documents of each ``kind`` that has at least one match."""
    inter_class_counts = edges.groupBy("node").agg(F.sum("n_links").alias("outside"))
    # Two documents in the same equivalence class overlap in exactly their shared shingles.
    members_match = _meets_jaccard_threshold(
        F.size("shared"), 2 * F.col("size") - F.size("shared"), ratio
    )
    intra_class_count = F.when(members_match, F.col("n_members") - 1).otherwise(0)
    matched = checkpoint_df(
        sets.select("node", "kind", "least_id", intra_class_count.alias("inside"))
        .join(inter_class_counts, "node", "left")
        .join(_label_components(edges), "node", "left")
        .selectExpr(
            "kind",
            "least_id",
            "coalesce(label, node) AS label",
            "inside + coalesce(outside, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    # Checkpoint first: adaptive execution cannot split a skewed component or class if the join's other side is
    # aggregated in the same stage.
    component_ids = checkpoint_df(
        matched.groupBy("label").agg(F.min("least_id").alias("component_id"))
    )
    return matched.join(component_ids, "label").select(
        "kind", "n_links", "component_id"
    )
