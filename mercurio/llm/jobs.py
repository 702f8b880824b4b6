"""One job per operator: ``(spark, data_dir) -> DataFrame`` over whole stored tables.

``<data_dir>/<table>.parquet`` holds ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``,
``toxic``, ``quality``), ``embeddings`` (``vec_id``, ``embedding``, ``label``) and ``pages`` (``page_id``, ``url``,
``html``). The jobs add short digests of ids, spans and texts, by which two runs can be compared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercurio.llm import (byte_bpe, embedding_dedup, exact_dedup, language_model, main_text, packing, personal_data,
                          simhash_dedup, text_quality, token_blocks, toxicity)

LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 7, 2
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 3, 1
QUALITY_FOLDS, QUALITY_HELD_OUT = 3, 1


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _in_fold(folds: int, fold: int) -> Column:
    """Whether the checksum of the document id falls into the fold that learning leaves out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, with one in seven kept out of training."""
    return language_model.score_texts(_table(spark, data_dir, "documents"), _in_fold(LANGUAGE_FOLDS, LANGUAGE_HELD_OUT))


def toxicity_model(docs: DataFrame, spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Model of the stored labels, with one document in three kept out of learning."""
    labels = _table(spark, data_dir, "labels").where(~_in_fold(TOXICITY_FOLDS, TOXICITY_HELD_OUT))
    return toxicity.learn_toxicity(docs, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was kept out of learning."""
    docs = _table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, spark, data_dir))
    return scored.select("doc_id", _in_fold(TOXICITY_FOLDS, TOXICITY_HELD_OUT).alias("held_out"), "score", "predicted", "evidence")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether its label was kept out of learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = _in_fold(QUALITY_FOLDS, QUALITY_HELD_OUT)
    labels = _table(spark, data_dir, "labels").where(~held_out)
    scored = text_quality.score_quality(docs, text_quality.learn_quality(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the spans of personal data in every document."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_form = F.filter("spans", lambda s: s["kind"] != personal_data.FOUND)
    return found.select("doc_id", *map(of_kind, personal_data.KINDS),
                        F.sha2(listed(by_form), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as a token file in the shared checkpoint folder and list what it holds."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    folder = f"{root.rstrip('/')}/tokens-{uuid.uuid4().hex}"
    token_blocks.write_token_file(_table(spark, data_dir, "documents"), folder)
    return token_blocks.read_token_file(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_dedup.simhash_components(_table(spark, data_dir, "documents"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of links and near-duplicate group of every embedding."""
    return embedding_dedup.embedding_links(_table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences."""
    return packing.pack_documents(_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return main_text.extract_main_text(_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document, and whether it stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of every document and the text they decode to, as digests."""
    decoded = byte_bpe.bpe_decode(byte_bpe.bpe_encode(_table(spark, data_dir, "documents")))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
