"""Shared DuckDB SQL fragments for feature engineering, one-hot encoding and fold assignment."""


def nan_to_null(column: str) -> str:
    """Convert NaN to NULL by string match, as DuckDB's `isnan` can miss NaNs in Parquet files."""
    return f"if({column}::VARCHAR LIKE '%nan', NULL, {column})"


# Union of the train and test sets, with NaN converted to NULL.
PEOPLE_CTES = f"""
people AS (
    SELECT * REPLACE ({nan_to_null("age")} AS age, {nan_to_null("fare")} AS fare)
    FROM (
        SELECT 'train' AS dataset, * FROM train_passengers
        UNION ALL BY NAME SELECT 'test' AS dataset, * FROM test_passengers)
),
train AS (SELECT * EXCLUDE (dataset) FROM people WHERE dataset = 'train')"""

FAMILY_BIN = """CASE
    WHEN coalesce(sibsp + parch, -1) = -1 THEN 'Unknown'
    WHEN sibsp + parch = 0 THEN '0'
    WHEN sibsp + parch BETWEEN 1 AND 3 THEN '4_below'
    WHEN sibsp + parch BETWEEN 4 AND 49 THEN '4_above' END"""

NAME_FLAG = "CASE WHEN contains(full_name, 'Master') THEN 'Yes' ELSE 'No' END"

FARE_FLAG = (
    "CASE WHEN pclass = 3 AND sex = 'female' AND fare > 24 THEN 'Yes' ELSE 'No' END"
)


def _fare_bin(fare: str) -> str:
    return f"""CASE
        WHEN {fare} >= 0 AND {fare} < 10.5 THEN '10.5_below'
        WHEN {fare} >= 10.5 AND {fare} < 75 THEN '10.5_to_75'
        WHEN {fare} >= 75 AND {fare} < 1500 THEN '75_above' END"""


SENTINEL_FARE_BIN = f"""CASE
    WHEN fare IS NULL OR (fare >= -1 AND fare < 0) THEN 'Unknown' ELSE {_fare_bin("fare")} END"""


def _features_cte(fare_bin: str) -> str:
    return f"""
features AS (
    SELECT dataset, passenger_id, survived, coalesce(pclass, -1) AS pclass,
           coalesce(sex, 'Unknown') AS sex, {fare_bin} AS fare, {FAMILY_BIN} AS sibsp_parch,
           {NAME_FLAG} AS name_master, {FARE_FLAG} AS fem_hfare_pcl3
    FROM people
),
feature_values AS (
    SELECT dataset, passenger_id, survived,
           fare IS NOT NULL AND sibsp_parch IS NOT NULL AS in_all_bins,
           unnest([1, 2, 3, 4, 5, 6]) AS feature_no,
           unnest(['Pclass', 'Sex', 'Fare', 'SibSp_Parch', 'Name_Master', 'Fem_Hfare_Pcl3'])
               AS feature,
           unnest([pclass::VARCHAR, sex, fare, sibsp_parch, name_master, fem_hfare_pcl3])
               AS category
    FROM features
)"""


SENTINEL_FEATURES = _features_cte(SENTINEL_FARE_BIN)

MEAN_FEATURES = _features_cte(
    _fare_bin("coalesce(fare, avg(fare) OVER (PARTITION BY dataset))")
)


def _encoding_ctes(fit_predicate: str, dropped: int) -> str:
    return f"""
categories AS (
    SELECT *, row_number() OVER (
        PARTITION BY feature_no
        ORDER BY CASE WHEN feature = 'Pclass' THEN category::BIGINT END, category) AS category_no
    FROM (SELECT DISTINCT feature_no, feature, category FROM feature_values
          WHERE dataset = 'train' AND {fit_predicate})
),
vocabulary AS (
    SELECT row_number() OVER (ORDER BY feature_no, category_no) - 1 AS slot, feature, category,
           feature || '_' || category AS indicator
    FROM categories WHERE category_no > {dropped}
),
encoded AS (
    SELECT dataset, passenger_id, survived,
           coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS slots
    FROM feature_values LEFT JOIN vocabulary USING (feature, category) GROUP BY ALL
),
cells AS (SELECT *, list_contains(slots, slot)::BIGINT AS one FROM encoded, vocabulary),
matrix AS (
    SELECT dataset, passenger_id, survived, list(one::DOUBLE ORDER BY slot) AS features
    FROM cells GROUP BY ALL
)"""


FULL_ENCODING = _encoding_ctes("category IS NOT NULL", dropped=0)

DROP_FIRST_ENCODING = _encoding_ctes("in_all_bins", dropped=1)

FOLDS_CTE = """
folds AS (
    SELECT passenger_id, ntile(5) OVER (PARTITION BY survived ORDER BY passenger_id) - 1 AS fold
    FROM train_passengers
)"""

# The full pipeline with sentinel imputation, plus the training rows with their slots and folds.
TRAINING_SET_CTES = f"""{PEOPLE_CTES}, {SENTINEL_FEATURES}, {FULL_ENCODING}, {FOLDS_CTE},
training AS (SELECT * FROM encoded JOIN folds USING (passenger_id) WHERE dataset = 'train')"""
