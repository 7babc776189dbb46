"""Linear models over one-hot encoded features. Scoring runs inside the JVM."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from foldwise.functions.columns import collection_literal
from foldwise.functions.scores import sigmoid
from foldwise.models.base import Model, select_first_fit
from foldwise.operators.encoding import CODES, OneHotEncoder
from foldwise.operators.joins import lookup_join
from foldwise.sources.folders import materialize
from foldwise.sources.tables import create_small_df

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearModel(Model):
    """Linear model whose `weights` hold each fit's indicator coefficients, then its intercept.

    Predicts class 1 when the margin exceeds `threshold`.
    """

    encoder: OneHotEncoder
    weights: Sequence[Sequence[float]]
    threshold: float = 0.0

    def coefficients(self, fit_no: int = 0) -> dict[str, float]:
        """Return one fit's coefficients, keyed by name."""
        return dict(
            zip([*self.encoder.names, INTERCEPT], self.weights[fit_no], strict=True)
        )

    def coefficient_table(self, spark: SparkSession, fit_no: int = 0) -> DataFrame:
        """Return the vocabulary, of any size, joined with one fit's coefficients and intercept."""
        schema = "slot long, coefficient double"
        weights_df = create_small_df(spark, enumerate(self.weights[fit_no]), schema)
        return _with_indicator_names(self.encoder.vocabulary(spark), weights_df)

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        weights_by_fit = collection_literal(
            [_pad_weights(weights) for weights in self.weights], "array<array<double>>"
        )
        margins = expr(f"transform(_fits, _weights -> {self._margin()})")
        scored_df = encoded_df.withColumn("_fits", weights_by_fit).withColumn(
            "_margins", margins
        )
        return scored_df.select(
            *encoded_df.columns,
            transform("_margins", sigmoid).alias("probabilities"),
            transform("_margins", self._class_of).alias("classes"),
        )

    def score_rows(self, encoded_df: DataFrame) -> DataFrame:
        """Score rows with a projection, which needs no join or shuffle and supports streaming."""
        weights = collection_literal(_pad_weights(self.weights[0]), "array<double>")
        margin = col("_margin")
        with_weights_df = encoded_df.withColumn("_weights", weights)
        scored_df = with_weights_df.withColumn("_margin", expr(self._margin()))
        return scored_df.select(
            *encoded_df.columns,
            sigmoid(margin).alias("probability"),
            self._class_of(margin).alias("predicted"),
        )

    def _margin(self) -> str:
        terms = [f"_weights[{CODES}[{i}]]" for i in range(len(self.encoder.columns))]
        return " + ".join([*terms, "element_at(_weights, -1)"])

    def _class_of(self, margin: Column) -> Column:
        return (margin > self.threshold).cast("long")


@dataclass(frozen=True)
class WideLinearModel(Model):
    """Linear model with weights stored in a DataFrame of `fit_no`, `slot` and `coefficient`.

    The intercept uses the slot after the last indicator. A positive margin predicts class 1.
    """

    encoder: OneHotEncoder
    table: DataFrame
    n_fits: int

    @cached_property
    def weights(self) -> list[list[float]]:
        """Weights collected to the driver, in the same layout as `LinearModel.weights`.

        Scoring, saving and `coefficient_table` do not trigger this collect.
        """
        arrow_table = self.table.toArrow().sort_by(
            [("fit_no", "ascending"), ("slot", "ascending")]
        )
        return arrow_table["coefficient"].to_numpy().reshape(self.n_fits, -1).tolist()

    def coefficients(self, fit_no: int = 0) -> dict[str, float]:
        """Return one fit's coefficients, keyed by name."""
        return LinearModel(self.encoder, self.weights).coefficients(fit_no)

    def coefficient_table(self, spark: SparkSession, fit_no: int = 0) -> DataFrame:
        """Return the vocabulary joined with one fit's coefficients and intercept."""
        weights_df = self.table.filter(col("fit_no") == fit_no).drop("fit_no")
        return _with_indicator_names(self.encoder.vocabulary(spark), weights_df)

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Predict by joining high-cardinality feature weights and inlining the rest as literals."""
        features = list(zip(self.encoder.features, self.encoder.slots))
        width = self.encoder.width
        inline_slots = [
            slot for feature, slots in features if feature.is_listed for slot in slots
        ]
        inline_weights = dict(
            self._by_slot(col("slot").isin([*inline_slots, width])).collect()
        )
        joined_df, terms = encoded_df, []
        for i, (feature, slots) in enumerate(features):
            code = col(CODES)[i]
            join_key = f"_slot_{i}"
            weights_col = f"_weights_{i}"
            if feature.is_listed:
                feature_weights = collection_literal(
                    [inline_weights[slot] for slot in slots], "array<array<double>>"
                )
                terms.append(get(feature_weights, code - slots.start))
            else:
                feature_weights = self._by_slot(
                    col("slot").between(slots.start, slots.stop - 1)
                )
                # A large lookup scans its input twice, so materialize to avoid recomputing joins.
                input_df = (
                    joined_df if joined_df.isStreaming else materialize(joined_df)
                )
                joined_df = lookup_join(
                    input_df.withColumn(join_key, code),
                    feature_weights.toDF(join_key, weights_col),
                    [join_key],
                )
                terms.append(col(weights_col))

        def compute_margin(fit_no: int) -> Column:
            total = sum(coalesce(term[fit_no], lit(0.0)) for term in terms)
            return when(col(CODES).isNotNull(), total + inline_weights[width][fit_no])

        return joined_df.withColumn(
            "_margins", array(*map(compute_margin, range(self.n_fits)))
        ).select(
            *encoded_df.columns,
            transform("_margins", sigmoid).alias("probabilities"),
            transform("_margins", lambda margin: (margin > 0).cast("long")).alias(
                "classes"
            ),
        )

    def score_rows(self, encoded_df: DataFrame) -> DataFrame:
        """Score rows without deduplicating, since high-cardinality patterns rarely repeat."""
        return select_first_fit(self.predict(encoded_df))

    def _by_slot(self, condition: Column) -> DataFrame:
        """Return each slot matching `condition` with an array of its weights, ordered by fit."""
        weights_by_fit = sort_array(collect_list(struct("fit_no", "coefficient")))
        return (
            self.table.filter(condition)
            .groupBy("slot")
            .agg(weights_by_fit["coefficient"])
        )


def _with_indicator_names(vocabulary_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    return vocabulary_df.join(weights_df, "slot", "right").fillna(
        {"indicator": INTERCEPT}
    )


def _pad_weights(weights: Sequence[float]) -> list[float]:
    """Insert a zero weight before the intercept for the code that sets no indicator."""
    return [*weights[:-1], 0.0, weights[-1]]
