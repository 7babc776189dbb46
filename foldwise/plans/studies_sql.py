"""DuckDB SQL for the tuned naive Bayes and k-NN submissions."""

from foldwise.plans.tuning_sql import BAYES_SEARCH_CTES, KNN_SEARCH_CTES

BAYES_SUBMISSION = f"""
WITH {BAYES_SEARCH_CTES}
SELECT passenger_id, predicted AS survived, alpha, mean_score AS cv_accuracy
FROM encoded JOIN bayes_classes USING (slots) JOIN winner USING (alpha)
WHERE dataset = 'test' AND held_out = -1"""

KNN_SUBMISSION = f"""
WITH {KNN_SEARCH_CTES}
SELECT passenger_id, predicted AS survived, metric, n_neighbors, weights, mean_score AS cv_accuracy
FROM encoded JOIN knn_classes USING (slots) JOIN winner USING (metric, n_neighbors, weights)
WHERE dataset = 'test' AND held_out = -1"""
