"""Exact duplicates by a distributed content sort.

Texts are equal when they are identical after every ASCII white-space character is deleted.
The normalised texts are range-partitioned by splitters that Spark samples, sorted inside
each partition (spilling to disk when needed), and each is compared in full with its
neighbour: Spark's sort aggregate over already sorted rows. The range key is the first
characters of the text, then its digest, then a salt from the document id, so that the
sampled splitters stay short, texts with one opening spread out, and a text stored millions
of times is shared among ``SALTS`` runs that may lie in different tasks. The runs of one text
are then put together by SHA-256 digest, one short row per run, and every document finds its
group through its own run, so that no task gets all copies of a text.

Null and empty texts, and texts of white space only, are all equal to each other. Repeated
rows of one document id each count and are each returned. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
OPENING_CHARS = 24
SALTS = 64


def without_white_space(text: Column) -> Column:
    """The text with every ASCII white-space character deleted; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _digest(body: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the text in UTF-8; never null."""
    return F.coalesce(F.sha2(body, 256), F.lit(""))


def _salt() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``, one row per row of ``docs``.

    Of equal texts, the row with the most characters in its original text stays, then the
    one with the smallest id (null ids last).
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    body = without_white_space(F.col("text"))
    texts = rows.select(
        "doc_id", F.coalesce(F.char_length("text"), F.lit(0)).alias("size"), body.alias("body"),
        _digest(body).alias("digest"), _salt().alias("salt"),
    ).withColumn("opening", F.substring("body", 1, OPENING_CHARS))
    # A grouping whose keys include the range keys needs no further shuffle.
    best = F.struct(-F.col("size"), F.col("doc_id").isNull(), F.col("doc_id"))
    runs = (texts.repartitionByRange("opening", "digest", "salt")
            .sortWithinPartitions("opening", "digest", "salt", "body")
            .groupBy("opening", "digest", "salt", "body")
            .agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("rows")))
    of_text = Window.partitionBy("digest")  # at most SALTS rows
    groups = runs.select("digest", "salt", F.min("best").over(of_text)["doc_id"].alias("keep_id"),
                         F.sum("rows").over(of_text).alias("group_size"))
    marked = rows.select("doc_id", _digest(body).alias("digest"), _salt().alias("salt"))
    return marked.join(groups, ["digest", "salt"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; ids must be unique for a
    single survivor, rows that repeat the surviving id all stay."""
    dropped = exact_duplicates(docs, id_col, text_col).where(~F.col("kept")).select(
        F.col("doc_id").alias("dropped")).distinct()
    return docs.join(dropped, docs[id_col].eqNullSafe(dropped["dropped"]), "left_anti")
