"""Corpus jobs ``job(spark, data_dir)`` over the tables stored in one folder."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import (
    benchmark_leaks,
    fingerprints,
    languages,
    length_buckets,
    lexical_search,
    licences,
    main_text,
    manifest,
    near_duplicates,
    personal_data,
    repeated_bytes,
    secrets,
    vector_search,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and places of the usual forms, and all places."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("usual", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{name}") for i, name in enumerate(personal_data.KINDS)],
        F.sha2(personal_data.listed(F.col("usual")), 256).alias("base_sha256"),
        personal_data.listed(F.col("all_spans")).alias("spans"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of every document: counts and places of the plain ones, and all places."""
    found = secrets.find_secrets(table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{name}") for i, name in enumerate(secrets.KINDS)],
        F.sha2(secrets.listed(F.col("plain")), 256).alias("base_sha256"),
        secrets.listed(F.array_union("plain", "hidden")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = languages.train(docs.where(~held_out), "text", "lang")
    found = languages.predict(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score", "language.spans")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return licences.find_licences(table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, as it is and half rewritten, and how alike they are."""
    return fingerprints.fingerprint_edits(table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch that every piece of every document is packed into."""
    return length_buckets.pack(table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings that stand earlier in the corpus."""
    return repeated_bytes.remove_repeated_bytes(table(spark, data_dir, "documents")).drop("kept")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents hold."""
    return benchmark_leaks.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hash tree over all documents, and whether each row's proof still holds after some texts were tampered with.

    The texts of about a third of the documents, chosen by a checksum of their
    ids, have their capital letters changed.  Their proofs lead to another
    root, unless the text had no capital letter.
    """
    docs = table(spark, data_dir, "documents")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lowered).otherwise(F.col("text"))
    given = manifest.row_digest(*[changed if name == "text" else F.col(name) for name in manifest.FIELDS])
    rows = manifest.with_proofs(docs, carried={"given": given})
    folded_root = manifest.folded(F.col("given"), F.col("steps"))
    return rows.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("steps")).alias("proof_sha256"), folded_root.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner products for every fiftieth one."""
    return vector_search.highest_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that share the weightiest words with each benchmark item."""
    return lexical_search.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
