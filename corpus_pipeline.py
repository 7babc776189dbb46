"""Corpus preprocessing pipeline that converts raw documents to token shards for training.

Removes toxic documents, near duplicates and benchmark contamination, then resamples the rest to the
target source weights and writes token ids. Every stage takes `(spark, docs, sf_dir)`, and all but
the last preserve the input columns, regardless of their names. Null text is treated as empty, and
empty input produces empty output. The deduplication stage also drops duplicate rows and rows with a
null `doc_id`; the mixing stage then intentionally duplicates rows when upsampling.
"""

from pyspark.sql import DataFrame, SparkSession

from foldwise.llm.decontamination import Decontaminator
from foldwise.llm.queries import (
    write_shards_to_shared_folder,
    mix_by_temperature,
    train_toxicity_model,
)
from foldwise.llm.simhash import drop_near_duplicates
from foldwise.sources.folders import fresh_folder
from foldwise.sources.tables import read_table, write_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in `sf_dir`."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that copy or paraphrase an item from the benchmark table in `sf_dir`."""
    return Decontaminator().drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights, then shuffle them."""
    packed_df = docs.selectExpr("doc_id", "source", "text", "struct(*) AS original")
    return mix_by_temperature(packed_df).select("original.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards and return one row per sequence with its location and documents."""
    return write_shards_to_shared_folder(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to the shared folder."""
    output_dir = fresh_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        write_tables(spark, output_dir, {name: stage(spark, docs, sf_dir)})
        docs = read_table(spark, output_dir, name)
    return docs
