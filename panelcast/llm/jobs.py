"""Jobs on the corpus tables of a data folder: each applies one operator to its whole table.

The tokenizers' files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import (
    context_mixing,
    exact_search,
    language_id,
    merkle_manifest,
    mixing,
    near_duplicates,
    page_wrappers,
    pieces,
    quality,
    secrets,
    token_alignment,
    vector_duplicates,
)
from panelcast.llm.texts import remainder
from panelcast.sources.panel import read_table


def tokenizer_file(name: str) -> bytes:
    """A file of the tokenizer folder, read once by the caller and sent to the tasks."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources at weights 3, 1, 2 takes of each document."""
    return mixing.mixed_documents(read_table(spark, data_dir, "documents"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word runs agree to 85 percent or more."""
    return near_duplicates.near_duplicate_components(read_table(spark, data_dir, "documents"), width=5, percent=85)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts of the known forms, and all spans."""
    found = secrets.secret_spans(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secrets.KINDS[:3]),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*secrets.KINDS[:3]))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    encoded = pieces.encoded_documents(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learnt from the labels of two thirds of them."""
    scores = quality.scored_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scores.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learnt from two thirds of them."""
    found = language_id.document_languages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of each hundredth vector among all others."""
    return exact_search.top_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of each document under a model learnt from nine tenths of them."""
    scores = context_mixing.document_likelihoods(read_table(spark, data_dir, "documents"))
    return scores.withColumn("held_out", ~F.col("learn")).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def vector_duplicates_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors whose cosine is 0.95 or more."""
    return vector_duplicates.vector_components(read_table(spark, data_dir, "embeddings"), 0.95)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page, without menus, adverts and the like."""
    return page_wrappers.main_texts(read_table(spark, data_dir, "pages"))


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document."""
    aligned = token_alignment.aligned_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    rows = aligned.select("row", "doc_id", *token_alignment.COUNTS, F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))
    scored = rows.join(token_alignment.link_scores(aligned), "row", "left")
    return scored.select("doc_id", *token_alignment.COUNTS, *(F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")), "groups_sha256")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of each document; a fifth of them are checked with their text in lower case."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = merkle_manifest.leaf_digest([*map(F.col, columns[:-1]), lowered])
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = merkle_manifest.document_proofs(read_table(spark, data_dir, "documents"), "source", "doc_id", columns, F.when(chosen, altered))
    siblings = F.array_join(F.transform("way", lambda s: F.concat(s["before"], s["after"])), "")
    return found.select(
        F.col("key").cast("bigint").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        merkle_manifest.folded_root(F.coalesce("changed", "digest"), F.col("way")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
