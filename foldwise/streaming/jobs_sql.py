"""DuckDB SQL for the expected results of the streaming jobs once all input is processed."""

from foldwise.plans.classification_sql import bayes_prediction_ctes
from foldwise.plans.passengers_sql import TRAINING_SET_CTES
from foldwise.plans.raw_files_sql import ACCEPTED_LINES_CTES

SCORED_PASSENGERS = f"""
WITH {TRAINING_SET_CTES}, {bayes_prediction_ctes([1], [-1])}
SELECT passenger_id, predicted AS survived, 6 - len(slots) AS unseen_features
FROM encoded JOIN bayes_classes USING (slots) WHERE dataset = 'test'"""

INGESTED_PASSENGERS = f"""
WITH {ACCEPTED_LINES_CTES}
SELECT * EXCLUDE (dataset, file_name, line_no), file_name, line_no
FROM accepted WHERE dataset = 'train'
QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY file_name DESC, line_no DESC) = 1"""

DAILY_ACCURACY = """
SELECT model, saved_at::DATE AS saved_day, count(*) AS scored,
       count(*) FILTER (predicted = survived) AS correct,
       avg((predicted = survived)::INT) AS accuracy
FROM (SELECT DISTINCT * EXCLUDE (score) FROM saved_predictions WHERE predicted IN (0, 1))
JOIN train_passengers USING (passenger_id) GROUP BY ALL"""
