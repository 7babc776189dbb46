"""DuckDB SQL for the naive Bayes and k-NN grid searches."""

from foldwise.plans.classification_sql import bayes_prediction_ctes, knn_prediction_ctes
from foldwise.plans.passengers_sql import TRAINING_SET_CTES

_SCORE_COLUMNS = ", ".join(
    f"max(score) FILTER (fold = {fold}) AS score_{fold}" for fold in range(5)
)


def _results(predictions_cte: str, param_cols: str, order_by: str) -> str:
    return f"""
scores AS (
    SELECT {param_cols}, fold, avg((predicted = survived)::INT) AS score
    FROM training JOIN {predictions_cte} USING (slots) WHERE fold = held_out GROUP BY ALL
),
results AS (
    SELECT row_number() OVER (ORDER BY {order_by}) - 1 AS candidate_no, {param_cols}, {_SCORE_COLUMNS},
           avg(score) AS mean_score, stddev_pop(score) AS sd_score,
           rank() OVER (ORDER BY round(avg(score), 12) DESC) AS score_rank
    FROM scores GROUP BY {param_cols}
),
winner AS (SELECT * FROM results ORDER BY score_rank, candidate_no LIMIT 1)"""


BAYES_SEARCH_CTES = f"""{TRAINING_SET_CTES},
{bayes_prediction_ctes([tenths / 10 for tenths in range(1, 10)], range(-1, 5))},
{_results("bayes_classes", "alpha", "alpha")}"""

KNN_SEARCH_CTES = f"""{TRAINING_SET_CTES}, {knn_prediction_ctes(range(9, 18, 2), range(-1, 5))},
{_results("knn_classes", "metric, n_neighbors, weights", "metric DESC, n_neighbors, weights DESC")}
"""

BAYES_SEARCH_RESULTS = f"WITH {BAYES_SEARCH_CTES} SELECT * FROM results"

KNN_SEARCH_RESULTS = f"WITH {KNN_SEARCH_CTES} SELECT * FROM results"

RESUMED_SEARCH_SCORES = f"""
WITH {KNN_SEARCH_CTES}
SELECT candidate_no, fold, score, 1 + candidate_no // 10 AS attempt
FROM scores JOIN results USING (metric, n_neighbors, weights)"""
