"""DuckDB SQL equivalents of the search and boosting log queries."""

from foldwise.plans.passengers_sql import nan_to_null

_SCORE_COLUMNS = ", ".join(
    f"max(score) FILTER (fold = {fold}) AS score_{fold}" for fold in range(5)
)

_RESULTS_CTES = f"""
latest AS (
    SELECT * FROM (SELECT * REPLACE ({nan_to_null("score")} AS score) FROM fold_scores)
    WHERE fold BETWEEN 0 AND 4
    QUALIFY row_number() OVER (
        PARTITION BY candidate_id, fold ORDER BY logged_at DESC, score DESC NULLS LAST) = 1
),
summaries AS (
    SELECT candidate_id, run_id, model, stage, {_SCORE_COLUMNS},
           CASE WHEN count(score) = 5 THEN avg(score ORDER BY fold) END AS mean_score,
           CASE WHEN count(score) = 5 THEN stddev_pop(score) END AS sd_score
    FROM search_candidates LEFT JOIN latest USING (candidate_id) GROUP BY ALL
),
results AS (
    SELECT *, CASE WHEN mean_score IS NOT NULL THEN rank() OVER (
        PARTITION BY run_id, model, stage ORDER BY round(mean_score, 12) DESC NULLS LAST)
    END AS score_rank
    FROM summaries
),
winners AS (
    SELECT *, count(*) OVER same AS candidates, count(*) FILTER (score_rank = 1) OVER same AS tied
    FROM results WINDOW same AS (PARTITION BY run_id, model, stage)
    QUALIFY candidate_id = min(candidate_id) FILTER (score_rank = 1) OVER same
)"""

SEARCH_RESULTS = f"WITH {_RESULTS_CTES} SELECT * FROM results"

BEST_CANDIDATES = f"""
WITH {_RESULTS_CTES}
SELECT run_id, model, stage, candidate_id, mean_score, candidates, tied FROM winners"""

FINAL_PARAMS = f"""
WITH {_RESULTS_CTES}, entries AS (
    SELECT run_id, model, stage, candidate_id, unnest(params) AS entry,
           generate_subscripts(params, 1) AS entry_no
    FROM search_candidates SEMI JOIN winners USING (candidate_id)
)
SELECT run_id, model, entry.param AS param, entry.setting AS setting, stage, candidate_id
FROM entries WHERE entry.param IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY run_id, model, entry.param ORDER BY stage DESC, entry_no DESC) = 1"""

MODEL_COMPARISON = f"""
WITH {_RESULTS_CTES}
SELECT run_id, model, stage, mean_score, sd_score,
       rank() OVER (PARTITION BY run_id ORDER BY round(mean_score, 12) DESC) AS score_rank
FROM (SELECT * FROM winners QUALIFY stage = max(stage) OVER (PARTITION BY run_id, model))"""

TRUNCATED_BOOSTING_HISTORIES = f"""
WITH complete AS (
    SELECT run_id, round_no,
           avg(train_auc ORDER BY fold) AS train_auc_mean, stddev_pop(train_auc) AS train_auc_sd,
           avg(valid_auc ORDER BY fold) AS valid_auc_mean, stddev_pop(valid_auc) AS valid_auc_sd,
           row_number() OVER (PARTITION BY run_id ORDER BY round_no) AS place
    FROM (SELECT DISTINCT * FROM boosting_rounds)
    WHERE fold BETWEEN 0 AND 4
      AND {nan_to_null("train_auc")} + {nan_to_null("valid_auc")} IS NOT NULL
    GROUP BY run_id, round_no HAVING count(*) = 5
),
bests AS (
    SELECT run_id, place, count(*) OVER (PARTITION BY run_id) AS length FROM complete
    QUALIFY round(valid_auc_mean, 12) > coalesce(max(round(valid_auc_mean, 12)) OVER (
        PARTITION BY run_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1)
),
waits AS (
    SELECT *, coalesce(lead(place) OVER (PARTITION BY run_id ORDER BY place) - 1, length) - place
                  AS idle
    FROM bests
),
cuts AS (
    SELECT run_id, coalesce(min(place) FILTER (idle >= 50), max(place)) AS last_place,
           bool_or(idle >= 50) AS stopped_early
    FROM waits GROUP BY run_id
)
SELECT * EXCLUDE (place, last_place) FROM complete JOIN cuts USING (run_id)
WHERE place <= last_place"""
