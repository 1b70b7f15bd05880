"""Clusters near-duplicate documents with MinHash: single-hash bottom-k sketches, verified on full shingle sets.

1. Sketch each document. Documents with identical shingle sets are deduplicated to one representative.
2. Apply prefix filtering. Near duplicates share so many sketch values that the rarest shared value is among the
   few rarest of either sketch. Only those go into the inverted index, which keeps common passages out.
3. Merge posting lists with the same minimum document id into a *candidate group*, and split it into tiles of
   bounded size. Each tile's task counts overlaps, filters pairs by the union sketch's estimate and verifies the rest.
4. Match in two passes. The first checks only each document's first candidate group, in linear work, and finds
   nearly all connections. The second compares documents that share a group but are still unconnected, so no edge
   is missed. Between passes, groups too large for a tile are rebuilt from full sets: without a sketch's margin of
   error, documents just below the threshold for a large cluster are pruned instead of compared with every member.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    first,
    max_by,
    row_number,
    struct,
)
from xxhash import xxh3_128_digest

from tidevault.llm.arrays import from_binary_array
from tidevault.llm.blocks import Blocks, Columns, lookup_corpus_counts, count_keys
from tidevault.llm.bottom_k import SimilarityConfig, SketchIndex
from tidevault.llm.corpus import (
    read_corpus,
    text_bytes,
    unnest_input_columns,
    nest_input_columns,
)
from tidevault.llm.steps import in_steps, materialize_step
from tidevault.operators.graph import connected_components
from tidevault.operators.groups import with_group_totals

_SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "content": pa.binary(),
    }
)
_SKETCH_BLOCK_BYTES = 4 << 20
_FULL_SET_SIZE = 2**31
# Per-document overhead added to the shingle count, which caps the number of short documents in a tile.
_DOCUMENT_WEIGHT = 1000


@in_steps
def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    *,
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the minimum id in the connected component, and `kept` is true for rows with that id.

    Texts are compared in full, split on ASCII whitespace with A to Z lowercased. Null or blank text matches
    nothing. Rows that share an id are one document, which can match through any of their texts. A row with a
    null id has no component and is kept. Other columns are ignored.
    """
    similarity = similarity or SimilarityConfig()
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_bytes().alias("text")
    )
    sketches = materialize_step(_compute_sketches(texts, similarity))
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    exact_matches = with_group_totals(
        valid_sketches.select("doc_id", "digest"),
        ["digest"],
        "doc_id",
        b=(F.min, "doc_id"),
    )
    members = _build_candidate_groups(valid_sketches, similarity)

    components = _find_components(
        _find_similarity_edges(
            _assign_initial_tiles(members, tile_shingles), texts, similarity
        )
    )
    members = _find_unresolved_groups(
        _with_component_id(members, components), texts, similarity, tile_shingles
    )
    new_edges = _find_similarity_edges(
        _assign_remaining_tiles(_with_component_id(members, components), tile_shingles),
        texts,
        similarity,
    )
    components = _find_components(
        new_edges.union(components).union(exact_matches.select("doc_id", "b"))
    )
    grouped = _with_component_id(sketches.select("doc_id", "n_shingles"), components)
    return grouped.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return the rows kept by `near_duplicate_groups`. For a repeated id, keep the row whose text sorts first."""
    kept_ids = near_duplicate_groups(docs, similarity).where("kept").select("doc_id")
    rows = nest_input_columns(docs, doc_id=col("doc_id").cast("bigint")).join(
        kept_ids, "doc_id", "left_semi"
    )
    rows = rows.withColumn(
        "copy", row_number().over(Window.partitionBy("doc_id").orderBy("given.text"))
    )
    return unnest_input_columns(rows.where("copy = 1")).union(
        docs.where("doc_id IS NULL")
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches = [], [], []
            for shingles in similarity.shingle_sets(batch["text"]):
                sizes.append(len(shingles))
                digests.append(xxh3_128_digest(shingles))
                sketches.append(shingles[: similarity.sketch_size].tobytes())
            yield pa.record_batch(
                [batch["doc_id"], sizes, digests, sketches], schema=_SKETCH_SCHEMA
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, digest binary, content binary",
    )


@in_steps
def _build_candidate_groups(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the representative documents in each candidate group, keyed by its minimum document id (`pivot`)."""

    def select_prefix_values(
        block: pa.Table, corpus_counts: pa.ChunkedArray
    ) -> Columns:
        values, offsets = from_binary_array(block["content"], np.uint64)
        doc_freq = lookup_corpus_counts(values, corpus_counts)
        rows = np.repeat(np.arange(len(block)), np.diff(offsets))
        shared = np.flatnonzero(doc_freq > 1)
        shared = shared[np.lexsort((values[shared], doc_freq[shared], rows[shared]))]
        suffix_lengths = np.searchsorted(
            rows[shared], rows[shared], "right"
        ) - np.arange(len(shared))
        sizes = block["n_shingles"].to_numpy()
        in_prefix = suffix_lengths >= similarity.least_overlap(sizes)[rows[shared]]
        prefix = shared[in_prefix]
        max_match_sizes = similarity.largest_partner(
            sizes[rows[prefix]], suffix_lengths[in_prefix]
        )
        postings = pa.StructArray.from_arrays(
            [values[prefix].view(np.int64), max_match_sizes], ["value", "reach"]
        )
        return {
            "values": pa.ListArray.from_arrays(
                np.searchsorted(rows[prefix], np.arange(len(offsets))), postings
            )
        }

    sketches = sketches.withColumn("given", struct("doc_id", "n_shingles", "digest"))
    blocks = Blocks(sketches, least_bytes=_SKETCH_BLOCK_BYTES)
    counts = count_keys(
        blocks, lambda block: (from_binary_array(block["content"], np.uint64)[0], None)
    )
    prefixes = blocks.extend(
        select_prefix_values,
        "values array<struct<value: bigint, reach: bigint>>",
        counts,
    )
    unique_sets = unnest_input_columns(
        prefixes.where("size(values) > 0"), "values"
    ).groupBy("digest", "n_shingles")
    unique_sets = materialize_step(
        unique_sets.agg(
            F.min("doc_id").alias("doc_id"), first("values").alias("values")
        )
    )
    postings = unique_sets.selectExpr("doc_id", "n_shingles", "inline(values)")
    posting_stats = postings.groupBy("value").agg(
        F.min("doc_id").alias("pivot"), F.min("n_shingles").alias("smallest")
    )
    members = postings.join(
        materialize_step(posting_stats.where("count(*) > 1")), "value"
    ).where("reach >= smallest")
    return members.selectExpr(
        "pivot", "doc_id", f"n_shingles + {_DOCUMENT_WEIGHT} AS weight"
    ).distinct()


def _assign_initial_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign first-pass tiles. Large groups are hashed twice with different salts so that their tiles overlap."""
    first_groups = materialize_step(
        members.groupBy("doc_id").agg(
            F.min("pivot").alias("pivot"), F.max("weight").alias("weight")
        )
    )
    counts = (
        first_groups.groupBy("pivot")
        .agg(ceil(F.sum("weight") / tile_shingles).alias("tiles"))
        .where("count(*) > 1")
    )
    salted = first_groups.join(materialize_step(counts), "pivot").withColumn(
        "x", expr("explode(sequence(1L, least(tiles, 2)))")
    )
    return salted.selectExpr(
        "pivot",
        "x",
        "pmod(xxhash64(x, doc_id), tiles) AS y",
        "doc_id",
        "doc_id AS component_id",
        "doc_id AS side",
    )


@in_steps
def _find_unresolved_groups(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
) -> DataFrame:
    """Return the candidate groups that span multiple components, rebuilding oversized ones from full shingle sets."""
    members = members.join(_count_bands(members, tile_shingles), "pivot")
    is_oversized = col("stray_bands") + col("main_bands") > 2
    small_groups = members.where(~is_oversized).select("pivot", "doc_id", "weight")
    if (
        rebuild_ids := materialize_step(
            members.where(is_oversized).select("doc_id").distinct()
        )
    ).isEmpty():
        return small_groups
    exact_config = replace(similarity, sketch_size=_FULL_SET_SIZE)
    full_sets = materialize_step(
        _compute_sketches(
            texts.join(rebuild_ids.hint("shuffle_hash"), "doc_id"), exact_config
        )
    )
    return small_groups.union(
        _build_candidate_groups(full_sets, exact_config)
    ).distinct()


def _count_bands(members: DataFrame, tile_shingles: int) -> DataFrame:
    """For each multi-component group, find the `largest` component and count the bands for it and for the rest."""
    weights = members.groupBy("pivot", "component_id").agg(
        F.sum("weight").alias("weight")
    )
    band_counts = weights.groupBy("pivot").agg(
        max_by("component_id", struct("weight", "component_id")).alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("stray_bands"),
        ceil(F.max("weight") / tile_shingles).alias("main_bands"),
    )
    return materialize_step(band_counts.where("stray_bands > 0"))


def _assign_remaining_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign second-pass tiles that pair each document outside a group's largest component with every member.

    Those documents are hashed into the first `stray_bands` bands, and the largest component into the rest.
    Tile (x, y) contains bands x and y, where x < `stray_bands` and y >= x.
    """
    band = """IF(component_id = largest,
        stray_bands + pmod(xxhash64(doc_id), main_bands), pmod(xxhash64(doc_id), stray_bands))"""
    banded = members.join(_count_bands(members, tile_shingles), "pivot").withColumn(
        "band", expr(band)
    )
    partner_bands = expr(
        "explode(sequence(0L, stray_bands + IF(component_id = largest, 0, main_bands) - 1))"
    )
    return banded.withColumn("partner", partner_bands).selectExpr(
        "pivot",
        "least(band, partner) AS x",
        "greatest(band, partner) AS y",
        "doc_id",
        "component_id",
        "IF(band = partner, doc_id, band) AS side",
    )


def _find_similarity_edges(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (`a`, `b`) between connected documents. Each tile emits fewer edges than it has documents."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        shingle_sets = list(similarity.shingle_sets(tile["text"]))
        ids, component_ids, sides = (
            tile[name].to_numpy() for name in ("doc_id", "component_id", "side")
        )
        root_ids = ids[
            SketchIndex(shingle_sets, similarity).connect(component_ids, sides)
        ]
        return pa.table({"a": ids[root_ids != ids], "b": root_ids[root_ids != ids]})

    # A shuffle hash join avoids sorting the texts; the tile rows on the build side are only a few numbers each.
    tile_texts = texts.join(materialize_step(tiles).hint("shuffle_hash"), "doc_id")
    return materialize_step(
        tile_texts.groupBy("pivot", "x", "y").applyInArrow(
            find_tile_edges, "a bigint, b bigint"
        )
    )


@in_steps
def _find_components(links: DataFrame) -> DataFrame:
    nodes = with_group_totals(
        connected_components(links), ["leader"], "node", component_id=(F.min, "node")
    )
    return nodes.selectExpr("node AS doc_id", "component_id")


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and Jaccard similarity >= 0.75."""
    return near_duplicate_groups(read_corpus(spark, data_dir))
