"""From raw documents to encoded training text.

Toxic documents and those without a recognisable language go, one of each group of near copies stays,
sources are mixed by weight, and the result is encoded. ``run`` writes each stage to the shared folder and
reads it back for the next one, so a stage that fails doesn't repeat those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import bpe, jaccard_join, language, mixing, toxicity
from orderlens.llm.storage import free_name, read_table, settled
from orderlens.session import fresh_path

#: A document goes if its score reaches TOXIC, or if the probability of its likeliest language is below SURE.
TOXIC, SURE = 0.5, 0.3


def _small_batches(spark: SparkSession) -> None:
    """Texts can be long, so what a Python worker gets at once is bounded by bytes, not only by rows."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "2m")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't score as toxic. Documents without text stay."""
    _small_batches(spark)
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < TOXIC)


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters, in a language that the model recognises."""
    name = free_name(docs, "found_language")
    found = docs.withColumn(name, language.language_of(language.fit_language(docs), F.col("text")))
    return found.where((F.col(name)["lang"] != language.UNDETERMINED) & (F.col(name)["score"] >= SURE)).drop(name)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies (5-word shingles, similarity 0.8).

    Each row is a document of its own, also if it shares its doc_id or has none; those without one come last.
    """
    if docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 OR doc_id IS NULL").isEmpty():
        groups = jaccard_join.jaccard_components(docs)
        others = groups.where("doc_id <> component_id").select("doc_id")
        return docs.join(others, "doc_id", "left_anti").select(docs.columns)
    row = free_name(docs, "row_id")
    rows = settled(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = jaccard_join.jaccard_components(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", row))
    kept = rows.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(first.alias("first")).select(F.col("first")[row].alias(row))
    return rows.join(kept, row, "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source, lang and the ids of the text."""
    _small_batches(spark)
    return docs.select("doc_id", "source", "lang", bpe.encode_text(bpe.read_ranks(bpe.vocabulary_path()), F.col("text")).alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("near duplicates", keep_one_of_each_group),
    ("mixture", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
