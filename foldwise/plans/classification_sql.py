"""Brute-force DuckDB SQL implementations of naive Bayes, k-NN and the accuracy bounds.

The model CTEs fit on `training` and predict every distinct row of `encoded`, once per held-out
fold. A fold of -1 means that nothing is held out.
"""

from collections.abc import Sequence

from foldwise.plans.passengers_sql import TRAINING_SET_CTES


def bayes_prediction_ctes(alphas: Sequence[float], held_out: Sequence[int]) -> str:
    """Build the `bayes_model` and `bayes_classes` CTEs for each `alpha` and `held_out` fold."""
    return f"""
bayes_counts AS (
    SELECT held_out, survived, slot, indicator, count(*) AS class_rows,
           count(*) FILTER (list_contains(slots, slot)) AS ones
    FROM training, vocabulary, unnest({list(held_out)}) AS fits(held_out)
    WHERE fold <> held_out GROUP BY ALL
),
bayes_model AS (
    SELECT *, ln(class_rows / sum(class_rows) OVER by_slot) AS log_prior,
           ln((ones + alpha) / sum(ones + alpha) OVER by_class) AS log_likelihood
    FROM bayes_counts, unnest({list(alphas)}::DOUBLE[]) AS smoothing(alpha)
    WINDOW by_slot AS (PARTITION BY alpha, held_out, slot),
           by_class AS (PARTITION BY alpha, held_out, survived)
),
bayes_scores AS (
    SELECT alpha, held_out, slots, survived,
           any_value(log_prior) + sum(log_likelihood * list_contains(slots, slot)::INT) AS score
    FROM (SELECT DISTINCT slots FROM encoded), bayes_model GROUP BY ALL
),
bayes_classes AS (
    SELECT alpha, held_out, slots, arg_max(survived, score - survived * 1e-9) AS predicted
    FROM bayes_scores GROUP BY ALL
)"""


def knn_prediction_ctes(k_values: Sequence[int], held_out: Sequence[int]) -> str:
    """Build the `knn_classes` CTE for each metric, value of k, weighting and `held_out` fold."""
    return f"""
reachable AS (
    SELECT * FROM training
    QUALIFY row_number() OVER (PARTITION BY slots, fold ORDER BY passenger_id) <= {max(k_values)}
),
distances AS (
    SELECT q.slots, passenger_id, survived, fold,
           len(q.slots) + len(t.slots) - 2 * len(list_intersect(q.slots, t.slots)) AS differing
    FROM (SELECT DISTINCT slots FROM encoded) AS q, reachable AS t
),
neighbours AS (
    SELECT *, row_number() OVER nearest AS place, first(differing) OVER nearest AS least_differing
    FROM distances, unnest({list(held_out)}) AS fits(held_out) WHERE fold <> held_out
    WINDOW nearest AS (PARTITION BY held_out, slots ORDER BY differing, passenger_id)
    QUALIFY place <= {max(k_values)}
),
voters AS (
    SELECT *, CASE metric WHEN 'manhattan' THEN differing ELSE sqrt(differing) END AS distance,
           CASE WHEN weights = 'uniform' THEN 1
                WHEN least_differing = 0 THEN (differing = 0)::INT ELSE 1 / distance END AS weight
    FROM neighbours, unnest(['minkowski', 'manhattan']) AS metrics(metric),
         unnest({list(k_values)}::BIGINT[]) AS counts(n_neighbors),
         unnest(['uniform', 'distance']) AS weightings(weights)
    WHERE place <= n_neighbors
),
knn_classes AS (
    SELECT metric, n_neighbors, weights, held_out, slots, max(distance) AS last_distance,
           (sum(weight * (2 * survived - 1)) > 1e-9)::BIGINT AS predicted
    FROM voters GROUP BY ALL
)"""


NAIVE_BAYES_MODEL = f"""
WITH {TRAINING_SET_CTES}, {bayes_prediction_ctes([1], [-1])}
SELECT survived, indicator, class_rows, ones, log_prior, log_likelihood FROM bayes_model"""

NEIGHBOUR_VOTES = f"""
WITH {TRAINING_SET_CTES}, {knn_prediction_ctes([9], [-1])}
SELECT passenger_id, max(predicted) FILTER (weights = 'uniform') AS uniform_class,
       max(predicted) FILTER (weights = 'distance') AS distance_class,
       max(last_distance) AS last_distance
FROM encoded JOIN knn_classes USING (slots)
WHERE dataset = 'test' AND metric = 'minkowski' GROUP BY ALL"""

ACCURACY_BOUNDS = f"""
WITH {TRAINING_SET_CTES}, guesses AS (
    SELECT fold, survived,
           (SELECT avg(survived) FROM training WHERE fold <> t.fold) > 0.5 AS majority,
           (SELECT avg(survived) FROM training WHERE fold <> t.fold AND slots = t.slots) > 0.5
               AS lookup,
           avg(survived) OVER (PARTITION BY fold, slots) > 0.5 AS own
    FROM training AS t
)
SELECT fold, count(*) AS passengers, avg((majority::INT = survived)::INT) AS majority_accuracy,
       avg((coalesce(lookup, majority)::INT = survived)::INT) AS lookup_accuracy,
       avg((own::INT = survived)::INT) AS ceiling_accuracy
FROM guesses GROUP BY fold"""
