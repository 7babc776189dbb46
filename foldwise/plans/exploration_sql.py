"""DuckDB SQL equivalents of the exploration queries."""

from foldwise.plans.passengers_sql import MEAN_FEATURES, PEOPLE_CTES, SENTINEL_FEATURES

EXPLORATION_REPORT = f"""
WITH {PEOPLE_CTES}, points AS (
    SELECT 'fare' AS chart, 'all' AS facet, floor(fare / 10) * 10 AS bucket, survived FROM train
    UNION ALL SELECT 'family', 'all', sibsp + parch, survived FROM train
    UNION ALL SELECT 'age', pclass || '/' || sex, floor(age), survived FROM train
              WHERE sex IN ('male', 'female')
    UNION ALL SELECT 'third_class_fare', sex, floor(fare), survived FROM train WHERE pclass = 3
)
SELECT chart, facet, bucket, count(*) AS passengers, sum(survived)::BIGINT AS survivors,
       avg(survived) AS survival_rate
FROM points WHERE facet IS NOT NULL AND bucket IS NOT NULL GROUP BY ALL"""

PROFILE_TABLE = f"""
WITH {PEOPLE_CTES}, filled AS (
    UNPIVOT (SELECT dataset, count(*) AS row_count, count(COLUMNS(* EXCLUDE (dataset)))
             FROM people GROUP BY dataset)
    ON COLUMNS(* EXCLUDE (dataset, row_count)) INTO NAME column_name VALUE filled
)
SELECT dataset, column_name, ordinal_position::BIGINT AS column_no,
       replace(lower(data_type), 'varchar', 'string') AS data_type, row_count, filled.filled
FROM filled JOIN information_schema.columns USING (column_name)
WHERE table_name = dataset || '_passengers'"""

HEAD_ROWS = f"WITH {PEOPLE_CTES} SELECT * FROM train ORDER BY passenger_id LIMIT 5"

FARE_OUTLIERS = f"WITH {PEOPLE_CTES} SELECT * FROM train WHERE fare > 300"

OLDEST_MASTERS = f"""
WITH {PEOPLE_CTES}
SELECT row_number() OVER (ORDER BY age DESC NULLS LAST, passenger_id) AS place,
       passenger_id, full_name, sex, age, survived
FROM train WHERE contains(full_name, 'Master') QUALIFY place <= 10"""

SURVIVAL_BY_FAMILY_BIN = f"""
WITH {PEOPLE_CTES}, {SENTINEL_FEATURES}
SELECT sibsp_parch, survived, count(*) AS passengers,
       count(*) / sum(count(*)) OVER (PARTITION BY sibsp_parch) AS share
FROM features WHERE dataset = 'train' AND sibsp_parch IS NOT NULL GROUP BY sibsp_parch, survived"""

SURVIVAL_BY_TICKET = """
SELECT ticket, survived, count(*) AS passengers,
       (sum(count(*)) OVER (PARTITION BY ticket))::BIGINT AS ticket_passengers,
       row_number() OVER (PARTITION BY ticket ORDER BY count(*) DESC, survived) AS place
FROM train_passengers WHERE ticket IS NOT NULL GROUP BY ticket, survived"""

FARE_BIN_COUNTS = f"""
WITH {PEOPLE_CTES}, {MEAN_FEATURES},
bins(bin_no, fare) AS (VALUES (1, '10.5_below'), (2, '10.5_to_75'), (3, '75_above'))
SELECT fare, count(passenger_id) AS passengers,
       row_number() OVER (ORDER BY count(passenger_id) DESC, bin_no) AS place
FROM bins LEFT JOIN (SELECT * FROM features WHERE dataset = 'test') USING (fare)
GROUP BY fare, bin_no"""

TICKETS_SEEN_IN_TRAINING = """
SELECT passenger_id, ticket,
       EXISTS (SELECT 1 FROM train_passengers AS t WHERE t.ticket = s.ticket) AS in_training
FROM test_passengers AS s"""

CATEGORY_SUMMARY = f"""
WITH {PEOPLE_CTES}, {SENTINEL_FEATURES}
SELECT feature, category, count(*) FILTER (dataset = 'train') AS train_rows,
       count(*) FILTER (dataset = 'test') AS test_rows, count(*) FILTER (survived = 1) AS survivors,
       avg(survived) AS survival_rate, count(survived) = 0 AS unseen
FROM feature_values WHERE category IS NOT NULL GROUP BY ALL"""

FEATURE_COMBINATIONS = f"""
WITH {PEOPLE_CTES}, {SENTINEL_FEATURES}
SELECT pclass, sex, coalesce(fare, 'out_of_range') AS fare,
       coalesce(sibsp_parch, 'out_of_range') AS sibsp_parch, name_master, fem_hfare_pcl3,
       count(*) AS passengers, sum(survived)::BIGINT AS survivors, avg(survived) AS survival_rate,
       CASE WHEN count(*) >= 30 AND sum(survived) * 10 >= count(*) * 7 THEN 1
            WHEN count(*) >= 30 AND sum(survived) * 10 <= count(*) * 3 THEN 0
       END::BIGINT AS clear_outcome
FROM features WHERE dataset = 'train' GROUP BY ALL"""
