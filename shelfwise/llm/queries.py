"""The corpus operators applied to whole tables of a folder, each returning one row per document, page or match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (contamination, infill, language, learned_partitions, lexical_search, line_quality, mixture, shards, token_counts,
                           vector_search, warc)
from shelfwise.llm.near_duplicates import near_duplicates
from shelfwise.llm.personal_data import BASE, with_personal_data
from shelfwise.session import new_folder


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def exact_top_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten best other vectors for every hundredth vector."""
    return vector_search.top_matches(_read(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return near_duplicates(_read(spark, root, "documents"), words=4, percent=85).select("doc_id", "n_shingles", "component_id")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = with_personal_data(_read(spark, root, "documents").select("doc_id", "text")).select("doc_id", "personal_data")
    places = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("personal_data", lambda x: x["kind"].isin(*BASE))
    counts = [F.expr(f"CAST(size(filter(personal_data, x -> x.kind = '{kind}')) AS bigint)").alias(f"n_{kind}") for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(places(base), 256).alias("base_sha256"), places(F.col("personal_data")).alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _read(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.where(_fold(5) != 0).select("text", "lang"))
    held_out = docs.withColumn("held_out", F.coalesce(_fold(5) == 0, F.lit(False)))
    return language.with_language(held_out, model, keep=["doc_id", "held_out"])


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = contamination.with_contamination(_read(spark, root, "documents"), _read(spark, root, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contamination.is_contaminated().alias("contaminated"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives in the shared folder and report what a read of them finds."""
    folder = new_folder(spark, "archives")
    warc.write_archives(warc.page_records(_read(spark, root, "pages")), folder)
    found = warc.read_archives(spark, folder).where(F.col("record_type").isin("response", "revisit"))
    number = lambda urn: F.regexp_extract(urn, "([0-9-]+)$", 1).try_cast("long")
    payload = F.coalesce("payload", F.lit(b""))
    stored = F.col("record_type") == "response"
    return found.select(
        number("record_id").alias("page_id"),
        F.when(stored, F.octet_length(payload).cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(stored, F.sha2(payload, 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under the vocabulary that TOKENIZER_DIR provides."""
    return token_counts.with_token_counts(_read(spark, root, "documents"), token_counts.read_pieces(), keep=["doc_id"])


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix with source weights 5, 2, 1 takes."""
    return mixture.with_copies(_read(spark, root, "documents"), keep=["doc_id"]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labelled ones."""
    docs = _read(spark, root, "documents")
    model = line_quality.fit(docs, _read(spark, root, "labels").where(_fold(4) != 2))
    held_out = docs.select("doc_id", "text", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"))
    return line_quality.with_quality(held_out, model, keep=["doc_id", "held_out"]).withColumn(
        "predicted", F.when(F.col("score") >= 0.7, 1).otherwise(0))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A shard from 0 to 23 and a slot in it for every document; shards have nearly equal sizes."""
    docs = _read(spark, root, "documents")
    dealt = shards.with_shards(docs.select("doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")),
                               shards=24, keep=["doc_id", "text_crc32"])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that share the most telling words with each benchmark item."""
    return lexical_search.ranked_documents(_read(spark, root, "documents"), _read(spark, root, "benchmark"), k=50)


def infill_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange every document for fill-in-the-middle training, restore it, and report cuts and checksums."""
    made = infill.with_infill(_read(spark, root, "documents"), seed="1", keep=["doc_id"])
    return infill.with_restored(made).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors found for every fiftieth vector."""
    vectors = _read(spark, root, "embeddings")
    return learned_partitions.nearest(vectors, F.col("vec_id") % 50 == 0, learned_partitions.fit(vectors), k=5)
