"""Exact deduplication using content-defined chunking.

Each text is split into chunks at boundaries that depend only on its content. Chunks are mapped to
IDs that are checked for hash collisions, so equal IDs guarantee equal chunks. A text's signature
(the `recipe` column) is its list of chunk IDs, so equal signatures guarantee equal texts.

Full documents are never shuffled. Each task shuffles every distinct chunk once, and all later
stages move eight bytes per chunk. Only built-in Spark SQL functions are used.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.selection import ROW_KEY, filter_kept_documents, text_hash
from tillbook.operators.joins import lookup, lookup_materialized
from tillbook.workspace import checkpoint

CHUNK_BYTES = 2048

# Matches up to the end of a sentence or line, capped at 1024 characters.
_SEGMENT = r"(?s)[^\n.!?]{0,1023}."


def exact_duplicates(
    documents: DataFrame, chunk_bytes: int = CHUNK_BYTES, hash_bits: int = 63
) -> DataFrame:
    """Assign each (`doc_id`, `text`) row to a group of identical texts, ignoring ASCII case.

    Returns `doc_id`, `keep_id` (the group's largest ID), `group_size`, `kept`, `text_sha256` (of
    the lowercased text) and `text_hash`. `chunk_bytes` is the average chunk size. Hash collisions
    are resolved, so the result does not depend on `chunk_bytes` or `hash_bits`.

    Null texts are treated as empty, and texts are never truncated. Identical rows each count toward
    the group size and get the same result. Null IDs sort first, and ties on ID are broken by text
    hash. Other columns are ignored, and empty input yields empty output.
    """
    chunked_df = _with_chunks(documents, chunk_bytes, hash_bits)
    signatures_df = checkpoint(_build_verified_signatures(chunked_df))
    groups_df = signatures_df.groupBy("recipe").agg(
        F.max(F.struct(*ROW_KEY)).alias("last"), F.count("*").alias("copies")
    )
    return lookup(
        signatures_df, groups_df.filter("copies > 1"), ["recipe"], "left"
    ).selectExpr(
        "doc_id",
        "coalesce(last.doc_id, doc_id) AS keep_id",
        "coalesce(copies, 1) AS group_size",
        "last IS NULL OR last = struct(doc_id, text_hash) AS kept",
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(
    documents: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Keep exactly one row per `exact_duplicates` group, preserving all columns."""
    return filter_kept_documents(documents, exact_duplicates(documents, chunk_bytes))


def with_content_chunks(
    rows: DataFrame, text_col: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add a `chunks` column by splitting `text_col` into content-defined chunks.

    A segment's hash determines whether it ends a chunk, with probability proportional to its
    length. An edit therefore affects only nearby chunks.
    """
    is_boundary = f"pmod(xxhash64(segment), {chunk_bytes}) < octet_length(segment)"
    ends_expr = f"""filter(
        transform(_segments, (segment, i) -> if({is_boundary} OR i + 1 = size(_segments), i + 1, 0)),
        stop -> stop > 0)"""
    start_expr = "if(i = 0, 0, _ends[i - 1])"
    chunks_expr = f"""transform(
        _ends, (stop, i) -> concat_ws('', slice(_segments, {start_expr} + 1, stop - {start_expr})))"""
    return (
        rows.withColumn("_segments", F.regexp_extract_all(text_col, F.lit(_SEGMENT), 0))
        .withColumn("_ends", F.expr(ends_expr))
        .withColumn("chunks", F.expr(chunks_expr))
        .drop("_segments", "_ends")
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z in `text`, using the much faster `lower` when the text is pure ASCII."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def _with_chunks(documents: DataFrame, chunk_bytes: int, hash_bits: int) -> DataFrame:
    """Return each document's digests, its `chunks` and their non-negative `hashes`."""
    lowercase_text = lower_ascii(F.coalesce("text", F.lit(""))).alias("lowered")
    normalized_df = documents.select("doc_id", text_hash(), lowercase_text)
    return with_content_chunks(normalized_df, "lowered", chunk_bytes).selectExpr(
        "doc_id",
        "text_hash",
        "sha2(lowered, 256) AS text_sha256",
        "chunks",
        f"transform(chunks, c -> shiftrightunsigned(xxhash64(c), {64 - hash_bits})) AS hashes",
    )


def _build_verified_signatures(chunked_df: DataFrame) -> DataFrame:
    """Build each document's `recipe` from its chunk hashes, giving colliding chunks unique IDs."""
    exploded_df = chunked_df.select(
        "text_sha256",
        F.posexplode(F.arrays_zip("hashes", "chunks")).alias("position", "pair"),
    ).selectExpr(
        "text_sha256", "position", "pair.hashes AS hash", "pair.chunks AS chunk"
    )
    signatures_df = chunked_df.drop("chunks").withColumnRenamed("hashes", "recipe")

    collisions_df = checkpoint(_find_colliding_chunks(exploded_df))
    if collisions_df.isEmpty():
        return signatures_df
    patches_df = (
        lookup_materialized(exploded_df, collisions_df, ["hash", "chunk"])
        .groupBy("text_sha256")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("position", "chunk_id"))).alias(
                "patches"
            )
        )
    )
    signature = F.expr(
        "transform(recipe, (hash, position) -> coalesce(patches[position], hash))"
    )
    joined_df = lookup(signatures_df, patches_df, ["text_sha256"], "left")
    return joined_df.withColumn("recipe", signature).drop("patches")


def _find_colliding_chunks(exploded_df: DataFrame) -> DataFrame:
    """Assign a negative `chunk_id` to each chunk that shares a hash with one that sorts before it.

    Each set holds only the distinct chunks for one hash, so it stays small even for hot keys.
    """
    buckets_df = exploded_df.groupBy("hash").agg(F.collect_set("chunk").alias("chunks"))
    colliding_chunk = F.explode(
        F.slice(F.sort_array("chunks"), 2, F.size("chunks"))
    ).alias("chunk")
    collisions_df = buckets_df.filter("size(chunks) > 1").select(
        "hash", colliding_chunk
    )
    return collisions_df.withColumn("chunk_id", -1 - F.monotonically_increasing_id())
