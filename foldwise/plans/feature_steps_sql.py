"""DuckDB SQL equivalents of the individual feature engineering steps."""

from foldwise.plans.passengers_sql import (
    FAMILY_BIN,
    FARE_FLAG,
    NAME_FLAG,
    PEOPLE_CTES,
    SENTINEL_FARE_BIN,
)

TRAINING_LABELS = "SELECT passenger_id, survived FROM train_passengers"

TRAINING_INPUTS = f"WITH {PEOPLE_CTES} SELECT * EXCLUDE (survived) FROM train"

THIRD_CLASS_PASSENGERS = f"WITH {PEOPLE_CTES} SELECT * FROM train WHERE pclass = 3"

HIGH_FARE_THIRD_CLASS_WOMEN = (
    f"WITH {PEOPLE_CTES} SELECT * FROM train WHERE {FARE_FLAG} = 'Yes'"
)

MASTER_TITLE_PASSENGERS = (
    f"WITH {PEOPLE_CTES} SELECT * FROM train WHERE {NAME_FLAG} = 'Yes'"
)

FAMILY_SIZES = """
SELECT passenger_id, sibsp, parch, sibsp + parch AS sibsp_parch FROM train_passengers"""

NAME_FLAGS = (
    f"SELECT passenger_id, full_name, {NAME_FLAG} AS name_master FROM train_passengers"
)

FARE_FLAGS = f"""
WITH {PEOPLE_CTES} SELECT passenger_id, pclass, sex, fare, {FARE_FLAG} AS fem_hfare_pcl3 FROM train"""

FILLED_VALUES = f"""
WITH {PEOPLE_CTES}
SELECT passenger_id, coalesce(pclass, -1) AS pclass, coalesce(sex, 'Unknown') AS sex,
       coalesce(fare, -0.5) AS fare, coalesce(sibsp + parch, -1) AS sibsp_parch
FROM train"""

BINNED_VALUES = f"""
WITH {PEOPLE_CTES}
SELECT passenger_id, coalesce(fare, -0.5) AS fare, {SENTINEL_FARE_BIN} AS fare_bin,
       coalesce(sibsp + parch, -1) AS sibsp_parch, {FAMILY_BIN} AS family_bin
FROM train"""

SURVIVAL_BY_FAMILY_SIZE = """
SELECT *, row_number() OVER (PARTITION BY sibsp_parch ORDER BY passengers DESC, survived) AS place
FROM (SELECT sibsp + parch AS sibsp_parch, survived, count(*) AS passengers
      FROM train_passengers WHERE sibsp + parch IS NOT NULL GROUP BY ALL)"""
