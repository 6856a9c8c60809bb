"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it kept and the
folder of the tables, and returns the documents that it keeps; the last returns the
packed sequences. ``run`` writes each stage's result and reads it for the next one, so a
failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import mixing, near_duplicates, packing, quality
from quotelake.session import stored
from quotelake.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops the documents that the quality classifier finds more likely bad than good."""
    rows = docs.select(F.struct("*").alias("row"), "text", "source", "lang")
    scored = quality.classifier(docs, read_table(spark, root, "labels"))(rows)
    return scored.where(F.col("scores.quality") >= 0.5).select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each class of near-duplicates, and all without words."""
    kept = near_duplicates.near_duplicates(docs).where("keep and copy_of is not null")
    named = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), near_duplicates.text_digest(F.col("text")).alias("digest"))
    same = named["id"].eqNullSafe(kept["doc_id"]) & (named["digest"] == kept["copy_of"])
    # Rows that repeat both id and text are one document.
    worded = named.join(kept, same, "left_semi").dropDuplicates(["id", "digest"]).select("row.*")
    return worded.unionByName(docs.where(~near_duplicates.has_words(F.col("text"))))


def mixed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats or drops documents so that the sources come near their shares of the mix."""
    mixed = mixing.mix(docs)
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def packed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs the documents' tokens into sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("source mix", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, applied to the table ``documents`` under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
