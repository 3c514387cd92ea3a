"""Jobs over whole tables: each takes (spark, data_dir) and returns one result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import bpe, html_text, jaccard_join, language, mixing, sharding, token_store, toxicity, vector_dedup, vector_search, warc
from orderlens.llm.storage import read_table
from orderlens.session import fresh_path


def _rest(doc_id: str, parts: int):
    """A document's part for holding texts out: the crc32 of its id in decimal, modulo ``parts``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture of all sources takes."""
    return mixing.mixing_report(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles have a Jaccard similarity of 0.85 or more."""
    return jaccard_join.jaccard_components(read_table(spark, data_dir, "documents"), words=4, percent=85)


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded: the number of its ids, and digests of the ids and of the decoded bytes."""
    ranks = bpe.read_ranks(bpe.vocabulary_path())
    coded = read_table(spark, data_dir, "documents").select("doc_id", bpe.encode_text(ranks, F.col("text")).alias("ids"))
    decoded = coded.select("doc_id", "ids", bpe.decode_ids(ranks, F.col("ids")).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    known = read_table(spark, data_dir, "labels").where(_rest("doc_id", 5) != 0)
    scored = docs.select("doc_id", (_rest("doc_id", 5) == 0).alias("held_out"), toxicity.toxicity_score(toxicity.fit_toxicity(docs, known), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_language(docs.where(_rest("doc_id", 4) != 2))
    found = docs.select("doc_id", (_rest("doc_id", 4) == 2).alias("held_out"), language.language_of(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's ids written to a token store and read back: where they start, how many they are, and their crc32."""
    path = fresh_path(spark, "token-store")
    lengths = token_store.write_token_store(read_table(spark, data_dir, "documents"), bpe.vocabulary_path(name="byte_bpe_50k.json"), path)
    return token_store.read_token_store(spark, path, lengths).drop("ids")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def vector_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.93 or more."""
    return vector_dedup.vector_duplicates(read_table(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back: its payload's size and digest, and whether it is stored or refers to an equal one."""
    files = warc.write_archives(read_table(spark, data_dir, "pages"), fresh_path(spark, "archives"))
    return warc.read_archives(spark, files).drop("payload")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", html_text.extracted_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document written to one of 16 shards of nearly equal size and read back: its size, checksum, shard and place there."""
    stored = sharding.write_shards(read_table(spark, data_dir, "documents"), fresh_path(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return stored.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
