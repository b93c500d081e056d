"""The operators applied to the standard tables.

Every function takes the session and the folder of Parquet tables and returns
a result over the whole table.  Vocabulary files are read from the folder that
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import fingerprints, near_duplicates, packing, page_text, personal_data, quality, repeated_lines, similar_vectors, token_files, word_bpe, word_model
from tablewright.session import work_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded text."""
    coded = word_bpe.encode_and_decode(_table(spark, data_dir, "documents"), _vocabulary("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and index the documents in them."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json"), path)
    return token_files.token_index(token_files.read_token_files(spark, path))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with similar sets of two-word shingles."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), width=2)


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    compared = fingerprints.compare_with_edits(_table(spark, data_dir, "documents"))
    edited = F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256")
    return compared.select("doc_id", "n_chars", edited, "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def _remainder(modulus: int) -> Column:
    """A repeatable split of documents by their ids."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % modulus


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document; a tenth of the documents is held out of training."""
    docs = _table(spark, data_dir, "documents")
    model = word_model.fit_word_model(docs.filter(_remainder(10) != 0))
    scored = word_model.score_texts(docs, model)
    return scored.select("doc_id", (_remainder(10) == 0).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, _table(spark, data_dir, "labels"), _remainder(4) != 2)
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= quality.BOUNDARY).cast("int").alias("predicted"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that match an earlier line of the corpus."""
    return repeated_lines.remove_repeated_lines(_table(spark, data_dir, "documents")).select("doc_id", "text", "lines_removed")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page, laid out as a browser would show it."""
    return page_text.extract_text(_table(spark, data_dir, "pages")).select("page_id", "url", "text")


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return similar_vectors.similar_vectors(_table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, each with the corpus's mixture of sources."""
    pieces = packing.pack(_table(spark, data_dir, "documents"), _vocabulary("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places of personal data in every document, and how many plain ones of each kind there are."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    plain = F.filter("spans", lambda s: s["plain"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [F.expr(f"size(filter(spans, s -> s.plain and s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
