"""Schemas, readers and the two feature recipes for the passenger datasets."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnan, lit
from pyspark.sql.types import StructType

from foldwise.functions.columns import Bins, nan_to_null, to_yes_no
from foldwise.models.training_set import TrainingSet
from foldwise.operators.encoding import CODES, Encoder, OneHotEncoder
from foldwise.operators.folds import shuffled_fold, stratified_fold
from foldwise.operators.projection import (
    column_mean,
    conform_to_schema,
    fill_missing,
    require_columns,
    union_tagged,
)
from foldwise.sources.csv_lines import (
    LINE_KEYS,
    accepted_rows,
    mark_superseded,
    parse_by_header,
    parse_lines,
    read_lines,
    rejected_lines,
)
from foldwise.sources.folders import materialize
from foldwise.sources.submissions import SubmissionFormat
from foldwise.sources.tables import is_csv_location, read_table, write_tables

ID = "passenger_id"
LABEL = "survived"

# Seed for all random operations, so that runs are reproducible.
SEED = 42

_COMMON_COLUMNS_DDL = (
    "pclass long, full_name string, sex string, age double, sibsp long, parch long, "
    "ticket string, fare double, cabin string, embarked string"
)
SCHEMAS = {
    "train": f"{ID} long, {LABEL} long, {_COMMON_COLUMNS_DDL}",
    "test": f"{ID} long, {_COMMON_COLUMNS_DDL}",
}

# Maps column names to CSV header names.
CSV_HEADERS = {
    ID: "PassengerId",
    LABEL: "Survived",
    "pclass": "Pclass",
    "full_name": "Name",
    "sex": "Sex",
    "age": "Age",
    "sibsp": "SibSp",
    "parch": "Parch",
    "ticket": "Ticket",
    "fare": "Fare",
    "cabin": "Cabin",
    "embarked": "Embarked",
}

SUBMISSION_FORMAT = SubmissionFormat(
    ID, LABEL, header=(CSV_HEADERS[ID], CSV_HEADERS[LABEL])
)

# The six engineered features in encoding order, with their display names.
FEATURES = {
    "pclass": "Pclass",
    "sex": "Sex",
    "fare": "Fare",
    "sibsp_parch": "SibSp_Parch",
    "name_master": "Name_Master",
    "fem_hfare_pcl3": "Fem_Hfare_Pcl3",
}

# Sentinels for missing values, and the bins for fare and family size.
SENTINELS = {"pclass": -1, "sex": "Unknown", "sibsp_parch": -1}
SENTINEL_FARE = -0.5
FARE_BINS = Bins((0, 10.5, 75, 1500), ("10.5_below", "10.5_to_75", "75_above"))
SENTINEL_FARE_BINS = Bins((-1, *FARE_BINS.edges), ("Unknown", *FARE_BINS.labels))
FAMILY_BINS = Bins((-1, -0.1, 0.1, 4, 50), ("Unknown", "0", "4_below", "4_above"))

# The title used for young boys, and the fare above which women in third class rarely survived.
MASTER_TITLE = "Master"
HIGH_THIRD_CLASS_FARE = 24


@dataclass(frozen=True)
class Recipe:
    """Configuration for deriving the six features. Each saved ensemble includes its own copy."""

    sentinels: Mapping[str, object] = field(default_factory=SENTINELS.copy)
    sentinel_fare: float = SENTINEL_FARE
    fare_bins: Bins = SENTINEL_FARE_BINS
    family_bins: Bins = FAMILY_BINS
    boys_title: str = MASTER_TITLE
    high_fare: float = HIGH_THIRD_CLASS_FARE

    @classmethod
    def from_json(cls, text: str) -> "Recipe":
        """Deserialise a recipe from the output of `to_json`."""
        settings = json.loads(text)
        for name in ("fare_bins", "family_bins"):
            settings[name] = Bins(*map(tuple, settings[name].values()))
        return cls(**settings)

    def to_json(self) -> str:
        """Serialise all settings to a JSON string."""
        return json.dumps(asdict(self))

    def features(
        self,
        passengers: DataFrame,
        keep: Sequence[str] = (),
        fare_bin: Column | None = None,
    ) -> DataFrame:
        """Return the id, any label, the features and `keep` columns. `fare_bin` overrides the fare."""
        require_columns(
            passengers, [ID, "pclass", "full_name", "sex", "sibsp", "parch", "fare"]
        )
        fare = coalesce(nan_to_null(col("fare")), lit(self.sentinel_fare))
        # Use a single projection so the flags read the raw fare, before imputation and binning.
        derived_df = passengers.withColumns(
            {
                "fare": self.fare_bins.label(fare) if fare_bin is None else fare_bin,
                "sibsp_parch": family_size(),
                "name_master": to_yes_no(has_master_title(self.boys_title)),
                "fem_hfare_pcl3": to_yes_no(
                    is_high_fare_third_class_woman(self.high_fare)
                ),
            }
        )
        imputed_df = fill_missing(derived_df, self.sentinels)
        binned_df = imputed_df.withColumn(
            "sibsp_parch", self.family_bins.label(col("sibsp_parch"))
        )
        id_label_cols = [name for name in (ID, LABEL) if name in passengers.columns]
        return binned_df.select(*id_label_cols, *FEATURES, *keep)


def family_size() -> Column:
    """Return the number of relatives aboard, or null if either count is missing."""
    return col("sibsp") + col("parch")


def has_master_title(title: str = MASTER_TITLE) -> Column:
    """Return whether the name contains `title` (case-sensitive)."""
    return col("full_name").contains(title)


def is_high_fare_third_class_woman(
    fare_threshold: float = HIGH_THIRD_CLASS_FARE,
) -> Column:
    """Flag third-class women above the fare threshold, the only group of women with low survival."""
    is_high_fare = (col("fare") > fare_threshold) & ~isnan("fare")
    return (col("pclass") == 3) & (col("sex") == "female") & is_high_fare


def mean_imputed_fare_bin(mean_from: DataFrame) -> Column:
    """Return the fare bin, imputing missing fares with the mean fare of `mean_from`."""
    mean_fare = lit(column_mean(mean_from, "fare"))
    return FARE_BINS.label(coalesce(nan_to_null(col("fare")), mean_fare))


def sentinel_features(passengers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the id, any label and the six features, with missing values as a separate category.

    All features are row-wise, so this is a single projection. `keep` lists passthrough columns.
    """
    return Recipe().features(passengers, keep)


def mean_features(
    passengers: DataFrame, mean_from: DataFrame | None = None
) -> DataFrame:
    """Like `sentinel_features`, but mean-impute fares from `mean_from` (default: `passengers`)."""
    fare_bin = mean_imputed_fare_bin(passengers if mean_from is None else mean_from)
    return Recipe().features(passengers, fare_bin=fare_bin)


def refused_rows(features_df: DataFrame, encoder: OneHotEncoder) -> DataFrame:
    """Return passengers with a null or unseen feature value, reporting the first one for each."""
    rejected_df = encoder.encode_strict(features_df).dropna(subset="refused_feature")
    return rejected_df.select(ID, "refused_feature", "refused_value")


def read_passenger_table(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read the 'train' or 'test' passenger table from `data_dir`."""
    return read_table(spark, data_dir, f"{dataset}_passengers")


def transform_train_and_test(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to the train and test sets and union the results, tagged by `dataset`."""
    results = {
        name: transform(read_passenger_table(spark, data_dir, name)) for name in SCHEMAS
    }
    return union_tagged(results, "dataset")


def parse_passenger_lines(
    lines_df: DataFrame, dataset: str, by_header: bool = False
) -> DataFrame:
    """Parse raw 'train' or 'test' CSV lines, requiring an id and, for 'train', a valid label."""
    checks = {"missing_id": col(ID).isNotNull()}
    if dataset == "train":
        checks["bad_label"] = col(LABEL).isin(0, 1)
    schema = StructType.fromDDL(SCHEMAS[dataset])
    if by_header:
        return parse_by_header(
            lines_df, schema, [CSV_HEADERS[name] for name in schema.names], checks
        )
    return parse_lines(lines_df, schema, checks)


def parse_and_mark_duplicates(lines_df: DataFrame, dataset: str) -> DataFrame:
    """Parse by header, set a rejection `reason` on all but each id's last valid row, and materialise."""
    return materialize(
        mark_superseded(parse_passenger_lines(lines_df, dataset, by_header=True), ID)
    )


def read_passengers(
    spark: SparkSession, path: str, dataset: str, quarantine_dir: str
) -> DataFrame:
    """Read a 'train' or 'test' dataset with one row per id from a Parquet table or CSV files.

    CSV input is parsed by header name and deduplicated by id, keeping the last valid row.
    Superseded duplicates and invalid lines are written to a table in `quarantine_dir`.
    """
    if not is_csv_location(spark, path):
        return conform_to_schema(spark.read.parquet(path), SCHEMAS[dataset])
    parsed_df = parse_and_mark_duplicates(read_lines(spark, path), dataset)
    write_tables(spark, quarantine_dir, {dataset: rejected_lines(parsed_df)})
    return accepted_rows(parsed_df).drop(*LINE_KEYS)


def full_training_set(train_df: DataFrame, folds: bool = True) -> TrainingSet:
    """Build a training set of one-hot encoded sentinel features, optionally with stratified folds.

    Counts for the shuffled early-stopping folds are computed in the same pass.
    """
    features_df = sentinel_features(require_columns(train_df, [LABEL]))
    fold = stratified_fold(features_df, ID, LABEL) if folds else None
    return TrainingSet.one_hot(
        features_df, FEATURES, ID, LABEL, fold, other_fold=shuffled_fold(ID, SEED)
    )


def drop_first_training_set(features_df: DataFrame, folds: bool = True) -> TrainingSet:
    """Build a drop-first encoded training set from `mean_features`, excluding out-of-range rows."""
    valid_df = require_columns(features_df, [LABEL]).dropna(subset=list(FEATURES))
    fold = stratified_fold(valid_df, ID, LABEL) if folds else None
    return TrainingSet.one_hot(valid_df, FEATURES, ID, LABEL, fold, drop_first=True)


def load_training_set(
    spark: SparkSession, data_dir: str, folds: bool = True
) -> TrainingSet:
    """Read the training data from `data_dir` and build its `full_training_set`."""
    return full_training_set(read_passenger_table(spark, data_dir, "train"), folds)


def load_drop_first_set(
    spark: SparkSession, data_dir: str, folds: bool = True
) -> TrainingSet:
    """Read the training data from `data_dir` and build its `drop_first_training_set`."""
    return drop_first_training_set(
        mean_features(read_passenger_table(spark, data_dir, "train")), folds
    )


def encode_passengers(passengers: DataFrame, encoder: Encoder) -> DataFrame:
    """Return each passenger's id and encoded sentinel features."""
    return encoder.encode(sentinel_features(passengers)).select(ID, CODES)


def load_test_rows(spark: SparkSession, data_dir: str, encoder: Encoder) -> DataFrame:
    """Read and encode the test set from `data_dir`."""
    return encode_passengers(read_passenger_table(spark, data_dir, "test"), encoder)
