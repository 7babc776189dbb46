"""End-to-end jobs that turn the passenger datasets into tuned models, reports and submissions.

Each job takes the train and test paths (Parquet tables or CSV files) and an output directory. It
writes `submissions/`, `reports/` and, for CSV input, `quarantine/` there, and fails before doing
any work if one of them already exists.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from foldwise.models.stacking import distinct_patterns
from foldwise.operators.encoding import CODES
from foldwise.operators.joins import lookup_join
from foldwise.operators.projection import union_tagged
from foldwise.plans.ensemble import eight_classes
from foldwise.plans.passengers import (
    ID,
    LABEL,
    SUBMISSION_FORMAT,
    drop_first_training_set,
    full_training_set,
    mean_features,
    read_passengers,
    refused_rows,
    sentinel_features,
)
from foldwise.plans.reports import Tuned, tuning_reports
from foldwise.plans.saved_predictions import VOTING_MODELS, compare_submissions
from foldwise.plans.stacking import TunedStack
from foldwise.session import run_concurrently
from foldwise.sources.folders import (
    join_path,
    fresh_folder,
    materialize,
    require_absent,
)
from foldwise.sources.tables import table_path, write_tables


@dataclass(frozen=True)
class Study:
    """The input datasets and output directory of one job."""

    train: DataFrame
    test: DataFrame
    out: str

    @classmethod
    def open(
        cls, spark: SparkSession, train_path: str, test_path: str, output_dir: str
    ) -> "Study":
        """Check that no output would be overwritten, then read the train and test datasets."""
        subdirs = ("submissions", "reports", "quarantine")
        require_absent(spark, *(join_path(output_dir, name) for name in subdirs))
        datasets = [
            read_passengers(spark, path, name, join_path(output_dir, "quarantine"))
            for name, path in (("train", train_path), ("test", test_path))
        ]
        return cls(*datasets, output_dir)

    @classmethod
    def of_tables(cls, spark: SparkSession, data_dir: str) -> "Study":
        """Create a study from the passenger tables in `data_dir`, with a new output directory."""
        train_path, test_path = (
            table_path(data_dir, f"{name}_passengers") for name in ("train", "test")
        )
        return cls.open(spark, train_path, test_path, fresh_folder(spark, "study"))

    @property
    def spark(self) -> SparkSession:
        return self.train.sparkSession

    def single_model(self, model_name: str) -> DataFrame:
        """Tune one classifier, refit the best candidate and write its submission.

        Returns the submission rows with the best parameters and `cv_accuracy`.
        """
        test_features = sentinel_features(self.test)
        tuned = Tuned.fit(full_training_set(self.train), model_name)
        predictions_df = tuned.model.transform(test_features).withColumnRenamed(
            "predicted", model_name
        )
        self.publish(
            predictions_df,
            [model_name],
            tuning_reports(self.spark, {model_name: tuned}),
        )
        best = tuned.tuning.best
        metadata = {**asdict(best.classifier), "cv_accuracy": best.mean}
        submission_df = SUBMISSION_FORMAT.read_export(
            self.spark, join_path(self.out, "submissions")
        )
        return submission_df.withColumns(
            {column: lit(value) for column, value in metadata.items()}
        )

    def stack(self) -> DataFrame:
        """Tune and stack all six classifiers and write the ensemble's submission.

        Returns the six meta-features and the predicted class for each test passenger.
        """
        stack, test_df = self._tuned_stack()
        predictions_df = lookup_join(test_df, stack.predictions(), [CODES]).drop(CODES)
        self.publish(predictions_df, ["stack"], tuning_reports(self.spark, stack.tuned))
        return predictions_df.withColumnRenamed("stack", LABEL)

    def eight_models(self) -> DataFrame:
        """Write submissions for six tuned models, their stack and a majority vote of all seven."""
        stack, test_df = self._tuned_stack()
        predict = partial(
            eight_classes, test_df, stack.first_level, stack.tuned["stack"].model
        )
        build_reports = partial(tuning_reports, self.spark, stack.tuned)
        predictions_df, reports = run_concurrently(
            self.spark, {"rows": predict, "reports": build_reports}
        ).values()
        self.publish(predictions_df, [*VOTING_MODELS, "vote"], reports)
        return predictions_df

    def drop_first(self, baseline_path: str | None = None) -> DataFrame:
        """Tune logistic regression and a forest with mean-imputed fares and drop-first encoding.

        The encoding cannot represent null or unseen categories, so those passengers are reported
        and excluded from both submissions. `baseline_path` is an earlier submission to compare
        with the forest's predictions.
        """
        features = {
            "train": mean_features(self.train),
            "test": mean_features(self.test),
        }
        training = drop_first_training_set(features["train"])
        encoder = training.encoder
        model_names = ["logistic", "forest"]
        tuned_models = run_concurrently(
            self.spark, {n: partial(Tuned.fit, training, n) for n in model_names}
        )

        rejection_cols = ["refused_feature", "refused_value"]
        test_df = materialize(
            encoder.encode_strict(features["test"]).select(ID, CODES, *rejection_cols)
        )
        patterns = distinct_patterns(test_df).dropna()
        for name in model_names:
            scored_df = tuned_models[name].model.predict(patterns)
            patterns = scored_df.select(
                *patterns.columns, col("classes")[0].alias(name)
            )
        is_rejected = isnull(CODES).alias("refused")
        predictions_df = lookup_join(test_df, patterns, [CODES]).select(
            ID, is_rejected, *model_names
        )
        valid_df = predictions_df.filter(~col("refused"))

        reports = tuning_reports(self.spark, tuned_models)
        rejected_dfs = {
            "train": refused_rows(features["train"], encoder),
            "test": test_df.filter(isnull(CODES)).select(ID, *rejection_cols),
        }
        reports["refused_rows"] = union_tagged(rejected_dfs, "dataset")
        if baseline_path:
            current_df = valid_df.select(ID, col("forest").alias(LABEL))
            submissions = {"earlier": baseline_path, "forest": current_df}
            reports["forest_differences"] = compare_submissions(self.spark, submissions)
        self.publish(valid_df, model_names, reports)
        best_params = asdict(tuned_models["logistic"].tuning.best.classifier)
        return predictions_df.withColumns(
            {name: lit(value) for name, value in best_params.items()}
        )

    def publish(
        self,
        predictions_df: DataFrame,
        model_names: Sequence[str],
        reports: dict[str, DataFrame],
    ) -> None:
        """Write the reports and one submission per model column, even if there are no rows."""
        long_df = predictions_df.unpivot(ID, model_names, "model", LABEL)
        write_submissions = partial(
            SUBMISSION_FORMAT.export,
            long_df,
            join_path(self.out, "submissions"),
            model_names,
        )
        write_reports = partial(
            write_tables, self.spark, join_path(self.out, "reports"), reports
        )
        run_concurrently(
            self.spark, {"submissions": write_submissions, "reports": write_reports}
        )

    def _tuned_stack(self) -> tuple[TunedStack, DataFrame]:
        test_features = sentinel_features(self.test)
        training = full_training_set(self.train)
        test_df = training.encoder.encode(test_features).select(ID, CODES)
        return TunedStack.fit(training, test_df), test_df


def eight_model_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: predict the test set with eight models and write a submission for each."""
    return Study.of_tables(spark, data_dir).eight_models()


def drop_first_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write logistic and forest submissions using mean-imputed fares and drop-first encoding."""
    return Study.of_tables(spark, data_dir).drop_first()


def submit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune logistic regression and write its submission."""
    return _submit(spark, data_dir, "logistic", "c", "class_weight")


def submit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a random forest and write its submission."""
    return _submit(spark, data_dir, "forest")


def submit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune gradient boosting and write its submission."""
    return _submit(spark, data_dir, "gradient")


def submit_regularized_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune regularised boosting and write its submission."""
    return _submit(spark, data_dir, "regularized")


def submit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune naive Bayes and write its submission."""
    return _submit(spark, data_dir, "bayes", "alpha")


def submit_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune k-NN and write its submission."""
    return _submit(
        spark, data_dir, "knn", "metric", col("n_neighbors").cast("long"), "weights"
    )


def submit_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the stacking ensemble and write its submission."""
    return Study.of_tables(spark, data_dir).stack()


def _submit(
    spark: SparkSession, data_dir: str, model_name: str, *param_cols: Column | str
) -> DataFrame:
    submission_df = Study.of_tables(spark, data_dir).single_model(model_name)
    return submission_df.select(ID, LABEL, *param_cols, "cv_accuracy")
