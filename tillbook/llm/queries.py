"""Queries that apply the corpus operators to every row and the full text of the stored tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.chats import format_chats
from tillbook.llm.decontamination import find_leaks, split_question_answer
from tillbook.llm.exact_dedup import exact_duplicates
from tillbook.llm.html_text import extract_main_text
from tillbook.llm.language import identify_languages, train_language_filters
from tillbook.llm.license_scan import scan_licenses, train_license_model
from tillbook.llm.packing import pack_documents
from tillbook.llm.secret_scan import PATTERN_KINDS, scan_secrets
from tillbook.llm.simhash import near_duplicates
from tillbook.llm.tables import held_out, read_table
from tillbook.llm.toxicity import score_toxicity, train_toxicity_model


def simhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate cluster."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "kept",
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").filter(~held_out())
    scored = score_toxicity(documents, train_toxicity_model(documents, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's confirmed license families and all detected notices."""
    documents = read_table(spark, tables_dir, "documents")
    return scan_licenses(documents, train_license_model(documents)).selectExpr(
        "doc_id",
        "sort_array(array_distinct(filter(notices, n -> n.confirmed).family)) AS licenses",
        "bigint(size(notices)) AS n_notices",
        "notices",
    )


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return exact_duplicates(read_table(spark, tables_dir, "documents")).drop(
        "text_hash"
    )


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        return F.array_join(spans, ",")

    pattern_matches = filter_by_kind(*PATTERN_KINDS)
    return scan_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        (F.size("secrets") - F.size(pattern_matches))
        .cast("bigint")
        .alias("n_confirmed"),
    )


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece in the training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def html_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, tables_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, training on the documents that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    identified = identify_languages(
        documents, train_language_filters(documents.filter(~held_out()))
    )
    return identified.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def chat_formatting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping prefixes of longer ones."""
    return format_chats(read_table(spark, tables_dir, "conversations"))


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item ids and overlap metrics."""
    items = split_question_answer(read_table(spark, tables_dir, "benchmark"))
    return find_leaks(read_table(spark, tables_dir, "documents"), items).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "leaks.item_id AS item_ids",
        *(
            f"nvl(array_max(leaks.{metric}), 0D) AS {metric}"
            for metric in ("bm25_share", "question_overlap", "answer_overlap")
        ),
    )
