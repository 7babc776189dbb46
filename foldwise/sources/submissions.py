"""Read and write submissions: CSV files with an ID and a predicted class per row.

A submission is a directory of part files, each with a header, so it can be written and read in
parallel. Existing submissions are never overwritten.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote_plus, unquote, unquote_plus

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat, left, length, lit, url_decode, url_encode

from foldwise.sources import folders

# Naming of a model's partition directory. The suffix preserves the model name even if it is empty.
_PREFIX, _SUFFIX = "model=", ".csv"


@dataclass(frozen=True)
class SubmissionFormat:
    """Maps a DataFrame's ID and class columns to their names in the CSV `header`."""

    id_col: str
    class_col: str
    header: tuple[str, str]

    def write(self, df: DataFrame, path: str) -> None:
        """Write one submission."""
        folders.require_absent(df.sparkSession, path)
        self._with_header(df).write.csv(path, header=True, mode="errorifexists")

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a submission directory or a single file, failing on an invalid header or value."""
        return self._reader(spark).csv(path).toDF(self.id_col, self.class_col)

    def export(
        self, df: DataFrame, export_dir: str, expected_models: Sequence[str] = ()
    ) -> None:
        """Write one submission per value of the `model` column in a single pass.

        Any model in `expected_models` that has no rows gets a header-only submission.
        """
        spark = df.sparkSession
        folders.require_absent(spark, export_dir)
        self.resume_export(df, export_dir)
        for model in set(expected_models) - set(exported_models(spark, export_dir)):
            name = _PREFIX + quote_plus(model).replace("%", "%25") + _SUFFIX
            folders.write_once(
                spark, export_dir, name, partial(self.write, df.limit(0))
            )

    def resume_export(self, df: DataFrame, export_dir: str) -> list[str]:
        """Resume a possibly interrupted export and return the models that were already exported.

        Rows for those models are filtered out at the source and their files are left unchanged.
        """
        spark = df.sparkSession
        completed = exported_models(spark, export_dir)
        with folders.staging_folder(spark, export_dir) as staging_dir:
            self.by_model(df.filter(~col("model").isin(list(completed)))).csv(
                staging_dir
            )
            for name in folders.list_names(spark, staging_dir, f"{_PREFIX}*"):
                publish = partial(
                    folders.move, spark, folders.join_path(staging_dir, name)
                )
                folders.write_once(spark, export_dir, name, publish)
        return list(completed)

    def by_model(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer partitioned by model as in an export, without per-model success markers."""
        encoded_df = df.withColumn("model", concat(url_encode("model"), lit(_SUFFIX)))
        return (
            self._with_header(encoded_df, "model")
            .write.partitionBy("model")
            .option("header", True)
        )

    def read_export(self, spark: SparkSession, export_dir: str) -> DataFrame:
        """Read all completed submissions in an export, with `model` as the first column."""
        reader = self._reader(spark, "model string").option("basePath", export_dir)
        raw_df = reader.csv(list(exported_models(spark, export_dir).values()))
        encoded_name = left("model", length("model") - len(_SUFFIX))
        decoded_df = raw_df.select(url_decode(encoded_name), *self.header)
        return decoded_df.toDF("model", self.id_col, self.class_col)

    def _with_header(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        name_pairs = zip((self.id_col, self.class_col), self.header)
        renamed_cols = [
            col(name).cast("long").alias(header_name)
            for name, header_name in name_pairs
        ]
        return df.select(*renamed_cols, *extra_cols)

    def _reader(self, spark: SparkSession, *extra_fields: str) -> DataFrameReader:
        schema = ", ".join([*(f"`{name}` long" for name in self.header), *extra_fields])
        return spark.read.schema(schema).options(
            header=True, enforceSchema=False, mode="FAILFAST"
        )


def exported_models(spark: SparkSession, export_dir: str) -> dict[str, str]:
    """Return the path of each completed submission in an export, keyed by model name."""
    paths_by_model = {}
    for name in folders.list_names(spark, export_dir, f"{_PREFIX}*{_SUFFIX}"):
        if folders.is_finished(spark, path := folders.join_path(export_dir, name)):
            paths_by_model[
                unquote_plus(unquote(name[len(_PREFIX) : -len(_SUFFIX)]))
            ] = path
    return paths_by_model
