"""A corpus pipeline: from raw documents to token ids for training.

Each stage is a function of the session, the documents that the previous stage
left and the data folder. ``run`` writes the result of each stage and gives the
next one what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import mixing, near_duplicates, pieces, quality, secrets
from panelcast.llm.jobs import tokenizer_file
from panelcast.llm.storage import saved
from panelcast.session import bounded_broadcast
from panelcast.sources.panel import read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, as they are.

    It learns from the labels of ``sf_dir`` that belong to ``docs``. Null and empty texts
    are scored like others, and equal texts get equal scores.
    """
    return quality.accepted_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Of several rows with one id, a single one stays: the smallest by its columns in
    order. Documents without an id, a text or a word are near duplicates of nothing.
    """
    groups = near_duplicates.near_duplicate_components(docs)
    kept = docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
    repeated = saved(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    repeated = bounded_broadcast(repeated)
    single = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(single.select("row.*"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask in place of each secret; null and empty texts stay as they are."""
    return secrets.redacted(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents left out or repeated so that the sources come near their weights.

    Documents without a source form a source of their own. Those without words count
    for nothing in the mix.
    """
    return mixing.repeated_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with an end id, which is all that a null or empty text has."""
    # Executors still hold memory of the earlier stages.
    encoded = pieces.encoded_documents(docs, tokenizer_file("piece_bpe_32k.model"), remembered=250_000)
    return encoded.select("doc_id", "n_tokens", F.split("ids", " ").cast("array<int>").alias("ids"))


STAGES = [
    ("quality", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
