"""DuckDB SQL for out-of-fold naive Bayes and k-NN predictions."""

from foldwise.plans.classification_sql import bayes_prediction_ctes, knn_prediction_ctes
from foldwise.plans.passengers_sql import TRAINING_SET_CTES

_FOLD_CLASSES_CTES = f"""{TRAINING_SET_CTES}, {bayes_prediction_ctes([1], range(5))}, {knn_prediction_ctes([9], range(5))},
fold_classes AS (
    SELECT 'bayes' AS model, held_out, slots, predicted FROM bayes_classes
    UNION ALL SELECT 'knn', held_out, slots, predicted FROM knn_classes
              WHERE metric = 'minkowski' AND weights = 'uniform'
)"""

OUT_OF_FOLD_CLASSES = f"""
WITH {_FOLD_CLASSES_CTES}
SELECT passenger_id, model, fold, survived, predicted
FROM training JOIN fold_classes USING (slots) WHERE fold = held_out"""

MEAN_FOLD_CLASSES = f"""
WITH {_FOLD_CLASSES_CTES}
SELECT passenger_id, model, avg(predicted) AS mean_prediction
FROM encoded JOIN fold_classes USING (slots) WHERE dataset = 'test' GROUP BY ALL"""
