"""Entry points ``(spark, folder)``: each reads its tables from ``folder`` and runs one corpus operator on all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paisaline.llm import (
    byte_bpe,
    chat,
    decontaminate,
    jaccard_join,
    ngram_model,
    periodic,
    pii,
    quality_model,
    quality_rules,
    repeats,
    secret_scan,
    sharding,
    whitening,
)
from paisaline.sources.tables import read_table

SHARDS = 16
#: Texts with at least this quality score are good.
MIN_QUALITY = 0.3
QUALITY_METADATA = ("n_chars",)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def _id_fold(folds: int = 5) -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data per document: fixed formats (counts and digest) and all kinds (listing)."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(F.array(*map(F.lit, pii.KINDS)), s["kind"]), s["start"], s["end"])), ",")
    fixed = F.filter("entities", lambda s: s["kind"] < len(pii.FIXED_KINDS))
    count = lambda kind: F.size(F.filter("entities", lambda s: s["kind"] == pii.KINDS.index(kind))).cast("bigint")
    return pii.find_entities(documents(spark, folder)).select(
        F.col("id").alias("doc_id"), *[count(kind).alias(f"n_{kind}") for kind in pii.FIXED_KINDS],
        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("entities")).alias("spans"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat benchmark items verbatim, and which items those are."""
    found = decontaminate.find_contamination(
        documents(spark, folder).select("doc_id", "text"), read_table(spark, folder, "benchmark"), output="found")
    item_ids = F.array_sort(F.array_distinct("found.items"))
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size(item_ids).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
                        decontaminate.is_contaminated(F.col("found")).alias("contaminated"), "found.longest")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every text by a model that has not seen a fifth of them."""
    held_out = _id_fold() == 1
    scored = ngram_model.score_texts(documents(spark, folder), ~held_out)
    return scored.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat an earlier one, and the digest of what is left."""
    return repeats.remove_repeats(documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each text, the two base rules, and the verdict of the rule cascade."""
    docs = documents(spark, folder).select("doc_id", "text")
    judged = quality_rules.judge(quality_rules.with_measures(docs), quality_rules.measured_rules())
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("rejected_by").isNull()).alias("kept"),
                         "rejected_by")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document's shingle set, the smallest id of its group of near duplicates, and its number of links."""
    return jaccard_join.near_duplicates(documents(spark, folder)).withColumnRenamed("id", "doc_id")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document after a reproducible shuffle."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents(spark, folder).select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                                           F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's byte-level BPE tokens and of the text they decode to."""
    model = byte_bpe.build_model(byte_bpe.read_ranks(byte_bpe.vocabulary_path()))
    coded = documents(spark, folder).select("doc_id", byte_bpe.round_trip(F.col("text"), model).alias("coded"))
    return coded.select("doc_id", (F.octet_length("coded.token_ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("coded.token_ids", 256).alias("ids_sha256"),
                        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that no longer one continues, as one training text."""
    return chat.format_chats(read_table(spark, folder, "conversations"))


def fit_quality(docs: DataFrame, labels: DataFrame) -> quality_model.Model:
    """The quality model, learned without the fifth of documents that is held out for tests."""
    return quality_model.fit(docs, labels.where(_id_fold() != 0), "quality", metadata=QUALITY_METADATA)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    docs = documents(spark, folder)
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    scored = quality_model.with_quality(docs.select("doc_id", "text", *QUALITY_METADATA), model,
                                        metadata=QUALITY_METADATA, output="score")
    return scored.select("doc_id", (_id_fold() == 0).alias("held_out"), "score",
                         (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened embeddings, one row per vector and component, with the share of the variance that each explains."""
    vectors = read_table(spark, folder, "embeddings")
    model = whitening.fit(vectors)
    values = whitening.whiten(vectors, model).select("id", "deviation", F.posexplode("whitened"))
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return values.select(
        F.col("id").alias("vec_id"), (F.col("pos") + 1).alias("component"), F.lit(model.rows).cast("bigint").alias("n"),
        "deviation", F.col("col").alias("whitened"), F.get(explained, F.col("pos")).alias("explained"),
        F.lit(model.identity_error).cast("double").alias("identity_error"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every text: their number, the most repetitive one, and digests of all and of what is left."""
    found = docs.select("doc_id", periodic.periodic_runs("text").alias("found")).select("doc_id", "found.runs", "found.text")
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    # Ratios of word counts differ as doubles whenever they differ at all.
    ranked = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"] / run["period"], -run["start"], -run["period"], run["length"].alias("length"),
        run["start"].alias("start"), run["period"].alias("period"))))
    return found.withColumn("top", ranked).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of secrets per document: the basic rules (counts and digest) and all rules (listing)."""
    basic = [rule.kind for rule in secret_scan.RULES[:3]]
    kinds = F.array(*[F.lit(rule.kind) for rule in secret_scan.RULES])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    return secret_scan.find_secrets(documents(spark, folder)).select(
        F.col("id").alias("doc_id"), *[count(at).alias(f"n_{kind}") for at, kind in enumerate(basic)],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] < len(basic))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
