"""Corpus queries over the `documents`, `labels` and `benchmark` tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from foldwise.llm import mixing, repeats, sanitisation, simhash
from foldwise.llm.decontamination import Decontaminator
from foldwise.llm.identifiers import IDENTIFIER_KINDS
from foldwise.llm.language import LanguageIdentifier
from foldwise.llm.quality import QualityClassifier
from foldwise.llm.texts import drop_null_ids
from foldwise.llm.token_shards import write_token_shards
from foldwise.llm.tokenizer import Tokenizer
from foldwise.llm.toxicity import ToxicityModel
from foldwise.sources.folders import fresh_folder
from foldwise.sources.tables import read_table

# Each source's target weight is its size raised to this power, which upsamples small sources.
MIXING_EXPONENT = 0.5


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _held_out(3, 1)
    model = QualityClassifier.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return model.transform(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one and hash the remaining bytes."""
    return repeats.remove_duplicate_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the documents to rebalance sources and return them in shuffled order."""
    return mix_by_temperature(_read_documents(spark, data_dir))


def token_shard_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token shards in training order and return each sequence's location."""
    return write_shards_to_shared_folder(_read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document identifier counts by kind, with identifier and revealing-term spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return sanitisation.sanitise(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        sha2("text", 256).alias("sanitised_sha256"),
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each document is toxic and its expected severity from 0 (harmless) to 2."""
    scored = train_toxicity_model(spark, data_dir).transform(
        _read_documents(spark, data_dir)
    )
    return scored.select("doc_id", "toxic", "score", "severity", "grade")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item ids and maximum overlap."""
    docs = _read_documents(spark, data_dir)
    leaks = (
        Decontaminator()
        .find_leaks(docs, read_table(spark, data_dir, "benchmark"))
        .groupBy("doc_id")
        .agg(
            collect_list("item_id").alias("item_ids"), F.max("overlap").alias("overlap")
        )
    )
    return (
        drop_null_ids(docs)
        .select("doc_id")
        .join(leaks, "doc_id", "left")
        .select(
            "doc_id",
            col("overlap").isNotNull().alias("contaminated"),
            sort_array(coalesce("item_ids", array())).alias("item_ids"),
            coalesce("overlap", lit(0.0)).alias("overlap"),
        )
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _held_out(4, 2)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).transform(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train on the binary labels in `data_dir`, splitting the toxic class into mild and severe."""
    labels = read_table(spark, data_dir, "labels")
    return ToxicityModel.fit(
        _read_documents(spark, data_dir), labels, split_top_grade=True
    )


def mix_by_temperature(docs: DataFrame) -> DataFrame:
    """Resample sources using `MIXING_EXPONENT` weights, targeting the original corpus size."""
    return mixing.mix_sources(
        docs, mixing.compute_temperature_weights(docs, MIXING_EXPONENT)
    )


def write_shards_to_shared_folder(docs: DataFrame) -> DataFrame:
    """Write token shards to a new path in the shared folder, log it, and return the shard index."""
    return write_token_shards(
        docs, Tokenizer.load(), fresh_folder(docs.sparkSession, "tokens")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _held_out(n_folds: int, holdout_fold: int) -> Column:
    """Flag holdout rows by the CRC-32 of the id string modulo `n_folds`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(holdout_fold)
