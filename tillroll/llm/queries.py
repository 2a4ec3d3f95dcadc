"""Ready-made runs of the corpus operators over the tables of a folder.

Each function takes a session and the folder that holds ``documents.parquet``,
``benchmark.parquet``, ``embeddings.parquet`` and ``pages.parquet``, and covers the whole table.
Long results (token ids, texts) are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, fingerprints, language_id, license_scan, manifest, nearest, ngram_join, packing, repetition, resampling, secret_scan, substring_dedup


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the text they decode to, as digests."""
    encoded = byte_bpe.decode_documents(byte_bpe.encode_documents(_table(spark, folder, "documents")))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 4096 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("piece_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train(documents.where(~held_out))
    return language_id.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document; the score is the best notice's certainty."""
    found = license_scan.scan_licenses(_table(spark, folder, "documents"))
    best = F.array_min(F.col("detections.priority"))
    joined = lambda name: F.array_join(name, ",").alias(name)
    score = F.coalesce(1 - best / 100.0, F.when(F.col("n_base") > 0, 0.5), F.lit(0.0)).alias("score")
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", joined("base_labels"), joined("labels"), score)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 50 words that an earlier one has."""
    kept = substring_dedup.remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return ngram_join.similar_documents(_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced version, with their likeness."""
    found = fingerprints.compare_with_edits(_table(spark, folder, "documents"))
    digest = F.sha2("edited_text", 256).alias("edited_sha256")
    return found.select("doc_id", "n_chars", digest, "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every string that looks like a secret, where it stands, and whether it is judged to be one."""
    forest = secret_scan.default_forest()
    found = secret_scan.scan_secrets(_table(spark, folder, "documents"), forest)
    return found.select("doc_id", F.inline("findings")).withColumn("is_secret", F.col("score") >= 0.4)


def repetitive_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document repeats itself, and whether it is worth keeping.

    ``base_failed`` marks texts under 10 words or with more than a fifth of
    their words in repeated runs of five; those are never kept.
    """
    judged = repetition.judge_repetition(_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents by language, and the proof of every row.

    To show that tampering is found, one row in seven is checked with its
    character count one too high.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, 1).otherwise(0)
    claimed = [F.col(name) + tampered if name == "n_chars" else F.col(name) for name in columns]
    return manifest.verify_rows(_table(spark, folder, "documents"), [F.col(name) for name in columns], claimed)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn in favour of those that resemble the benchmark's texts."""
    drawn = resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
