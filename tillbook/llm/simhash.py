"""Near-duplicate detection using SimHash (Charikar, 2002) and a meet-in-the-middle search.

If two fingerprints are within a given Hamming distance, their Hamming balls of half that radius
(rounded up) overlap. Each distinct fingerprint is exploded into the variants in its ball, and one
shuffle groups the fingerprints that share a variant. Group size is bounded by the size of a ball
(65 for a distance of 2), no matter how similar the documents are.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.selection import filter_kept_documents, text_hash
from tillbook.llm.words import map_texts
from tillbook.operators.graph import connected_components
from tillbook.operators.joins import lookup, with_group_totals
from tillbook.workspace import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**16 - 1


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Assign each (`doc_id`, `text`) row to a connected component of similar fingerprints.

    Returns `doc_id`, `fingerprint`, `component_id` (the minimum id reachable through edges of at
    most `max_distance` bits), `kept` (whether this is that canonical row) and `text_hash`.

    Null texts and texts without words get fingerprint 0, which is matched like any other. Long
    texts are not truncated. Duplicate rows get identical results. Null ids sort last, and the text
    hash breaks ties between ids. Other columns are ignored, and empty input produces empty output.
    """
    fingerprinted = checkpoint(
        documents.select(
            "doc_id", text_hash(), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    nodes = checkpoint(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
    )
    components = connected_components(build_fingerprint_edges(nodes, max_distance))
    duplicate_nodes = (
        nodes.join(components.toDF("fingerprint", "component"), "fingerprint", "left")
        .filter("component IS NOT NULL OR copies > 1")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    canonical = with_group_totals(
        duplicate_nodes, ["component"], F.min("first").alias("leader")
    )

    joined = lookup(
        fingerprinted,
        canonical.select("fingerprint", "leader"),
        ["fingerprint"],
        "left",
    )
    canonical_key = F.coalesce("leader", sort_key)
    return joined.select(
        "doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == sort_key).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `near_duplicates` component, preserving all columns."""
    return filter_kept_documents(
        documents, near_duplicates(documents, shingle_words, max_distance)
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of a text's XXH64 shingle hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a
    shingle counts. A text with fewer than `shingle_words` words is treated as a single shingle.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "bigint"
    )


def build_fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return distance-verified edges (`node_a`, `node_b`) between distinct `fingerprint` values.

    Fingerprints that share a variant are linked to the one nearest to it rather than pairwise. This
    gives the same connected components as linking all pairs within `max_distance`, because the
    fingerprint nearest to a pair's midpoint is within that distance of both.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError(
            "max_distance must be from 0 to 4; balls grow too large beyond that"
        )
    masks = F.expr(
        f"array({', '.join(f'{mask}L' for mask in _hamming_ball_masks((max_distance + 1) // 2))})"
    )
    variants = fingerprints.select(
        "fingerprint", F.posexplode(masks).alias("step", "mask")
    ).select(F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"), "step")
    candidates = variants.withColumn(
        "nearest", F.min("step").over(Window.partitionBy("variant"))
    )
    pairs = candidates.filter("step > nearest").select(
        F.col("variant").bitwiseXOR(masks[F.col("step")]).alias("node_a"),
        F.col("variant").bitwiseXOR(masks[F.col("nearest")]).alias("node_b"),
    )
    edges = pairs.selectExpr(
        "least(node_a, node_b) node_a", "greatest(node_a, node_b) node_b"
    )
    return edges.distinct().filter(f"bit_count(node_a ^ node_b) <= {max_distance}")


def _hamming_ball_masks(radius: int) -> list[int]:
    """Return all signed 64-bit masks with at most `radius` bits set, by ascending bit count."""
    masks = [
        sum(1 << bit for bit in bits)
        for count in range(radius + 1)
        for bits in combinations(range(64), count)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        # On bytes, lower() and split() only handle ASCII letters and ASCII whitespace.
        if words := text.lower().split():
            fingerprint_bits[row] = _majority_bits(
                words, min(shingle_words, len(words))
            )
    return pa.array(np.packbits(fingerprint_bits, axis=1).view(np.int64).ravel())


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shingle_count = len(words) - shingle_words + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, shingle_count, _SHINGLE_BATCH_SIZE):
        count = min(_SHINGLE_BATCH_SIZE, shingle_count - start)
        shifted = (
            words[start + shift : start + shift + count]
            for shift in range(shingle_words)
        )
        digests = map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
        )
        bits = np.unpackbits(np.fromiter(digests, np.uint64, count).view(np.uint8))
        bit_counts += bits.reshape(count, 64).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > shingle_count
