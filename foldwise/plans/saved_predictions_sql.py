"""DuckDB SQL equivalents of the saved-prediction queries."""

from foldwise.plans.passengers_sql import nan_to_null

_VOTING_MODELS = (
    "logistic",
    "forest",
    "gradient",
    "regularized",
    "bayes",
    "knn",
    "stack",
)

_CLASSES_CTES = f"""
classes AS (
    SELECT run_id, model, passenger_id, predicted FROM saved_predictions WHERE predicted IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY run_id, model, passenger_id ORDER BY saved_at DESC, predicted) = 1
),
votes AS (
    SELECT run_id, passenger_id, count(*) AS votes, sum(predicted)::BIGINT AS yes_votes,
           (avg(predicted) > 0.5)::BIGINT AS survived
    FROM classes WHERE model IN {_VOTING_MODELS} GROUP BY ALL
)"""

_SCORES_CTE = f"""
scores AS (
    SELECT run_id, model, score, survived
    FROM saved_predictions JOIN train_passengers USING (passenger_id)
    WHERE {nan_to_null("score")} IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, model, passenger_id ORDER BY saved_at DESC, score) = 1
)"""


def _roc_auc_sql(group_cols: str) -> str:
    """Build a per-group ROC AUC query using the rank-sum formula, with average ranks for ties."""
    return f"""
WITH {_SCORES_CTE}, ranked AS (
    SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY score)
              + (count(*) OVER (PARTITION BY {group_cols}, score) - 1) / 2 AS mean_rank
    FROM scores
)
SELECT {group_cols}, sum(survived)::BIGINT AS positives, sum(1 - survived)::BIGINT AS negatives,
       (sum(mean_rank * survived) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY {group_cols}"""


ROC_AUC_BY_RUN = _roc_auc_sql("run_id, model")

POOLED_ROC_AUC = _roc_auc_sql("model")

CURRENT_SUBMISSIONS = """
SELECT model, passenger_id, predicted AS survived FROM saved_predictions WHERE predicted IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY model, passenger_id ORDER BY saved_at DESC, predicted) = 1
"""

FOREST_DIFFERENCES = f"""
WITH {_CLASSES_CTES},
a AS (SELECT run_id, passenger_id, predicted AS forest FROM classes WHERE model = 'forest'),
b AS (SELECT run_id, passenger_id, predicted AS forest_b FROM classes WHERE model = 'forest_b')
SELECT run_id, passenger_id, forest, forest_b,
       CASE WHEN forest IS NULL THEN 'only_forest_b' WHEN forest_b IS NULL THEN 'only_forest'
            ELSE 'class' END AS difference
FROM a FULL JOIN b USING (run_id, passenger_id)
WHERE forest IS DISTINCT FROM forest_b
  AND run_id IN (SELECT run_id FROM a INTERSECT SELECT run_id FROM b)"""

SUBMISSION_AUDIT = """
WITH runs AS (SELECT run_id, count(DISTINCT passenger_id) AS size FROM saved_predictions GROUP BY 1)
SELECT run_id, model, count(*) AS row_count, count(DISTINCT passenger_id) AS passengers,
       count(*) FILTER (predicted IS NULL OR predicted NOT IN (0, 1)) AS invalid_rows,
       count(DISTINCT (passenger_id, predicted)) FILTER (predicted IN (0, 1))
           - count(DISTINCT passenger_id) FILTER (predicted IN (0, 1)) AS conflicting_passengers,
       size - passengers AS missing_passengers,
       row_count = passengers AND invalid_rows = 0 AND missing_passengers = 0 AS is_sound
FROM saved_predictions JOIN runs USING (run_id) GROUP BY run_id, model, size"""

ALIGNED_CLASSES = f"""
WITH {_CLASSES_CTES}
PIVOT (SELECT * FROM classes WHERE model IN {_VOTING_MODELS})
ON model IN {_VOTING_MODELS} USING max(predicted) GROUP BY run_id, passenger_id"""

MAJORITY_VOTES = f"WITH {_CLASSES_CTES} SELECT * FROM votes"

MODEL_AGREEMENT = f"""
WITH {_CLASSES_CTES}
SELECT a.model AS model_a, b.model AS model_b, count(*) AS shared_cases,
       count(*) FILTER (a.predicted <> b.predicted) AS disagreements,
       avg((a.predicted = b.predicted)::INT) AS agreement
FROM classes AS a JOIN classes AS b USING (run_id, passenger_id)
WHERE a.model < b.model GROUP BY ALL"""

LEADERBOARD = f"""
WITH {_CLASSES_CTES}, entries AS (
    SELECT * FROM classes WHERE model <> 'vote'
    UNION ALL SELECT run_id, 'vote', passenger_id, survived FROM votes
)
SELECT run_id, model, count(*) AS scored, count(*) FILTER (predicted = survived) AS correct,
       correct / scored AS accuracy,
       rank() OVER (PARTITION BY run_id ORDER BY accuracy DESC) AS score_rank
FROM entries JOIN train_passengers USING (passenger_id) GROUP BY run_id, model"""

SURVIVAL_BY_SCORE_BAND = f"""
WITH {_SCORES_CTE}
SELECT model, least(floor(score * 10), 9)::BIGINT AS band, count(*) AS predictions,
       sum(survived)::BIGINT AS survivors, avg(survived) AS survival_rate, avg(score) AS mean_score
FROM scores WHERE score BETWEEN 0 AND 1 GROUP BY ALL"""
