"""DuckDB SQL equivalents of the feature, encoding and fold queries."""

from foldwise.plans.passengers_sql import (
    DROP_FIRST_ENCODING,
    FOLDS_CTE,
    MEAN_FEATURES,
    PEOPLE_CTES,
    SENTINEL_FEATURES,
    TRAINING_SET_CTES,
)

FEATURES_SENTINEL = f"WITH {PEOPLE_CTES}, {SENTINEL_FEATURES} SELECT * FROM features"

FEATURES_MEAN = f"WITH {PEOPLE_CTES}, {MEAN_FEATURES} SELECT * FROM features"

FILL_MEAN = f"""
WITH {PEOPLE_CTES}
SELECT passenger_id, fare IS NULL AS was_missing,
       coalesce(fare, avg(fare) OVER ()) AS fare_own_mean,
       coalesce(fare, (SELECT avg(fare) FROM train)) AS fare_train_mean
FROM people WHERE dataset = 'test'"""

ONEHOT_VOCABULARY = f"WITH {TRAINING_SET_CTES} SELECT * FROM vocabulary"

ONEHOT_FULL = f"""
WITH {TRAINING_SET_CTES} SELECT passenger_id, survived, features FROM matrix WHERE dataset = 'train'"""

ONEHOT_APPLY = f"""
WITH {TRAINING_SET_CTES}
SELECT passenger_id, features, (6 - list_sum(features))::BIGINT AS unseen_features
FROM matrix WHERE dataset = 'test'"""

ONEHOT_DROP_FIRST = f"""
WITH {PEOPLE_CTES}, {MEAN_FEATURES}, {DROP_FIRST_ENCODING}
SELECT passenger_id, survived, features
FROM matrix SEMI JOIN (SELECT * FROM feature_values WHERE in_all_bins) USING (dataset, passenger_id)
WHERE dataset = 'train'"""

ONEHOT_APPLY_STRICT = f"""
WITH {PEOPLE_CTES}, {MEAN_FEATURES}, {DROP_FIRST_ENCODING}, unseen AS (
    SELECT dataset, passenger_id, feature AS refused_feature, category AS refused_value
    FROM feature_values ANTI JOIN categories USING (feature, category)
    QUALIFY row_number() OVER (PARTITION BY dataset, passenger_id ORDER BY feature_no) = 1
)
SELECT passenger_id, CASE WHEN refused_feature IS NULL THEN features END AS features,
       refused_feature, refused_value
FROM matrix LEFT JOIN unseen USING (dataset, passenger_id) WHERE dataset = 'test'"""

CORRELATION_MATRIX = f"""
WITH {TRAINING_SET_CTES}
SELECT a.indicator AS indicator_a, b.indicator AS indicator_b,
       if(isnan(corr(a.one, b.one)), NULL, corr(a.one, b.one)) AS r
FROM cells AS a JOIN cells AS b USING (dataset, passenger_id)
WHERE dataset = 'train' GROUP BY ALL"""

MATRIX_TOTALS = f"""
WITH {TRAINING_SET_CTES}
SELECT dataset, slot, indicator, count(*) AS row_count, sum(one)::BIGINT AS ones
FROM cells GROUP BY ALL"""

STRATIFIED_FOLDS = f"""
WITH {FOLDS_CTE}
SELECT passenger_id, survived, fold FROM train_passengers JOIN folds USING (passenger_id)"""

BALANCED_WEIGHTS = """
SELECT passenger_id, survived,
       count(*) OVER () / count(DISTINCT survived) OVER () / count(*) OVER (PARTITION BY survived)
           AS weight
FROM train_passengers"""
