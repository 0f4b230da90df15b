"""A corpus pipeline: good, distinct, uncontaminated documents with personal data masked, as token ids.

``STAGES`` lists (name, function). Each function takes the session, the documents that the stage before kept and the
folder of the other tables, and returns its own documents. ``run`` applies them in order and writes every result
once, so that a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paisaline.llm import byte_bpe, decontaminate, jaccard_join, jobs, pii, quality_model
from paisaline.llm.tables import written
from paisaline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts. Without labels all score alike and stay."""
    model = jobs.fit_quality(docs, read_table(spark, folder, "labels"))
    score = quality_model.score(model, F.col("text"), *[F.col(name) for name in jobs.QUALITY_METADATA])
    return docs.where(score >= jobs.MIN_QUALITY)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat benchmark items."""
    return decontaminate.remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` is the new length."""
    return pii.mask_entities(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    model = byte_bpe.build_model(byte_bpe.read_ranks(byte_bpe.vocabulary_path()))
    coded = docs.withColumn("_coded", byte_bpe.round_trip(F.col("text"), model))
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", (F.octet_length("_coded.token_ids") / 4).cast("bigint").alias("n_tokens"),
                        "_coded.token_ids", (F.col("_coded.decoded") == text).alias("round_trip"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("personal data", mask_personal_data),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
