"""Skew-resistant deduplication for streams with heavily duplicated rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    Streaming `dropDuplicates` shuffles all duplicates of a row to one task, whereas an aggregation
    combines them map-side first. A micro-batch's timestamp is fixed in the checkpoint, so a row is
    new if and only if its earliest and latest batch timestamps are equal.
    """
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    flagged_df = timestamped_df.groupBy(*stream_df.columns).agg(is_new.alias("_is_new"))
    return flagged_df.filter("_is_new").drop("_is_new")
