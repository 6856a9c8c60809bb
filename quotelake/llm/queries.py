"""Each operator of this package applied to its table under ``root``, with its result in columns that are easy to compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import chat, cross_polytope, exact_search, licenses, markov, minmax, mixing, near_duplicates, packing, quality, url_rules
from quotelake.sources.tables import read_table

#: Host, path and verdict of the address rules.
ADDRESS_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 takes from each document."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("words"))
    mixed = mixing.mix(docs, words_in=F.col("words"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    return exact_search.largest_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """About the ten nearest vectors of every hundredth vector."""
    return cross_polytope.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def formatted_chats(events: DataFrame) -> DataFrame:
    """Digests of what the rendered conversations of an event log say, read back from the rendered text."""
    rendered = chat.render(chat.final_messages(events))
    told = rendered.withColumns({"turns": chat.read_back(F.col("formatted")), "learnt": chat.under_loss(F.col("formatted"), F.col("loss"))})
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return told.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 1024 tokens."""
    packed = packing.pack(read_table(spark, root, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the address rules on every page."""
    rules = spark.createDataFrame(ADDRESS_RULES, "host string, path string, verdict string")
    return url_rules.judge(read_table(spark, root, "pages"), rules)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of every document; ``good`` from one half on."""
    docs = read_table(spark, root, "documents")
    scored = quality.classifier(docs, read_table(spark, root, "labels"))(docs)
    return scored.select(
        "doc_id", F.col("scores.content").alias("content_score"), F.col("scores.page").alias("page_score"),
        F.col("scores.quality").alias("quality"), (F.col("scores.quality") >= 0.5).alias("good"),
    )


def duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-duplicates and number of links of every document."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents")).drop("copy_of")


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """What every document hangs together with by four fifths of its word pairs."""
    return minmax.linked_documents(read_table(spark, root, "documents"))


def scored_texts(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of every text; a seventh of the documents is held out of training."""
    docs = read_table(spark, root, "documents")
    return markov.score(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    found = licenses.find_licenses(read_table(spark, root, "documents"))
    exact = F.transform(F.filter("places", lambda p: p["exact"]), lambda p: p["start"])
    exact_labels = F.transform(F.filter("places", lambda p: p["exact"]), lambda p: p["label"])
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(exact).alias("first_word"), F.array_max(exact).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(exact_labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"]))), ",").alias("labels"),
        "score",
    )
