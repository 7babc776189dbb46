"""Run a streaming job on a directory of Parquet files, or backfill it from a stored table."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod
from pyspark.sql.streaming import DataStreamWriter

from foldwise.operators.projection import conform_to_schema
from foldwise.sources import folders

# Maximum input size per micro-batch, which limits how much is reprocessed after a failure.
MAX_BATCH_BYTES = 256 * 2**30


class StreamingJob(Protocol):
    """A streaming job with a DDL input `schema` that stores its output and checkpoint in `folder`."""

    folder: str
    schema: str

    def writer(self, stream_df: DataFrame, /) -> DataStreamWriter:
        """Build the job's stream writer. The caller sets the checkpoint location and trigger."""

    def result(self, spark: SparkSession) -> DataFrame:
        """Read the output the job has written so far."""


def run_available_now(spark: SparkSession, job: StreamingJob, input_dir: str) -> None:
    """Process the files that have arrived since the job last ran, then stop."""
    reader = spark.readStream.schema(job.schema)
    stream_df = reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=MAX_BATCH_BYTES
    ).parquet(input_dir)
    checkpoint_dir = folders.join_path(job.folder, "checkpoint")
    writer = job.writer(stream_df).option("checkpointLocation", checkpoint_dir)
    writer.trigger(availableNow=True).start().awaitTermination()


def backfill(job: StreamingJob, df: DataFrame, num_chunks: int = 3) -> DataFrame:
    """Replay all rows of a stored table, unchanged, through a new job and return its result.

    Rows are moved in chunks to the `inbox` directory under `job.folder`. The job stops after each
    chunk and resumes from its checkpoint, as in scheduled runs. Use `run_available_now` to continue
    processing after the backfill.
    """
    spark = df.sparkSession
    input_dir = folders.join_path(job.folder, "inbox")
    chunk_id = pmod(monotonically_increasing_id(), lit(num_chunks))
    chunked_df = conform_to_schema(df, job.schema).withColumn("delivery", chunk_id)
    with folders.staging_folder(spark, job.folder) as staging_dir:
        chunked_df.write.partitionBy("delivery").parquet(staging_dir)
        for name in folders.list_names(spark, staging_dir, "delivery=*"):
            folders.move(
                spark,
                folders.join_path(staging_dir, name),
                folders.join_path(input_dir, name),
            )
            run_available_now(spark, job, input_dir)
    return job.result(spark)
