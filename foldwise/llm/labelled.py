"""Sample a bounded training set of labelled documents for a classifier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from foldwise.llm.texts import select_ids_and_texts
from foldwise.operators.ordered import hash_sample
from foldwise.sources.folders import materialize


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return up to `max_rows` distinct (`text`, `label`) pairs, sampled by a hash of `doc_id`.

    Null labels and labels with no matching document are ignored. Duplicate IDs resolve to the
    maximum label and minimum text. Pairs are deduplicated so that heavily repeated texts cannot
    dominate the sample. `rank` is a hash of the pair, used to sort collected rows deterministically.
    """
    label = col(label_col).cast("long")
    labelled_df = (
        labels.filter(label.isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    matched_df = materialize(
        labelled_df.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_df = hash_sample(matched_df, xxhash64("doc_id"), max_rows)
    joined_df = select_ids_and_texts(docs).join(broadcast(sampled_df), "doc_id")
    texts = joined_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return (
        texts.select("text", "label")
        .distinct()
        .withColumn("rank", xxhash64("text", "label"))
    )
