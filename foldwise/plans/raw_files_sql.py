"""DuckDB SQL equivalents of the raw file queries."""

from foldwise.plans.classification_sql import bayes_prediction_ctes
from foldwise.plans.passengers_sql import FULL_ENCODING, SENTINEL_FEATURES

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_INTEGER_PATTERN = "-?[0-9]{1,18}"
_DECIMAL_PATTERN = rf"{_INTEGER_PATTERN}(\.[0-9]+)?"

_SPLIT_LINES_CTES = f"""
records AS (
    SELECT *, regexp_replace(line_text, chr(13) || '$', '') AS record
    FROM (SELECT 'train' AS dataset, 12 AS width, * FROM train_csv_lines
          UNION ALL SELECT 'test', 11, * FROM test_csv_lines)
    WHERE line_no <> 1
),
unquoted AS (
    SELECT *, [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN regexp_extract_all(record || ',', '({_FIELD_PATTERN}),', 1)] AS texts
    FROM records WHERE record <> ''
),
split AS (
    SELECT *,
           regexp_full_match(record, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*') AND len(texts) = width AS is_whole,
           [CASE WHEN t NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') THEN t END
            FOR t IN CASE width WHEN 12 THEN texts ELSE texts[:1] || [''] || texts[2:] END] AS v
    FROM unquoted
)"""

ACCEPTED_LINES_CTES = f"""{_SPLIT_LINES_CTES},
judged AS (
    SELECT *, CASE
        WHEN NOT is_whole THEN 'malformed'
        WHEN NOT list_bool_and(
            [regexp_full_match(v[n], '{_INTEGER_PATTERN}') FOR n IN [1, 2, 3, 7, 8]]
            || [regexp_full_match(v[n], '{_DECIMAL_PATTERN}') FOR n IN [6, 10]]) THEN 'bad_number'
        WHEN v[1] IS NULL THEN 'missing_id'
        WHEN dataset = 'train' AND coalesce(v[2]::BIGINT, -1) NOT IN (0, 1) THEN 'bad_label'
    END AS reason
    FROM split
),
accepted AS (
    SELECT dataset, file_name, line_no, try_cast(v[1] AS BIGINT) AS passenger_id,
           try_cast(v[2] AS BIGINT) AS survived, try_cast(v[3] AS BIGINT) AS pclass,
           v[4] AS full_name, v[5] AS sex, try_cast(v[6] AS DOUBLE) AS age,
           try_cast(v[7] AS BIGINT) AS sibsp, try_cast(v[8] AS BIGINT) AS parch, v[9] AS ticket,
           try_cast(v[10] AS DOUBLE) AS fare, v[11] AS cabin, v[12] AS embarked
    FROM judged WHERE reason IS NULL
)"""

TYPED_ROWS = f"WITH {ACCEPTED_LINES_CTES} SELECT * FROM accepted"

REJECTED_LINES = f"""
WITH {ACCEPTED_LINES_CTES}
SELECT dataset, file_name, line_no, reason, line_text FROM judged WHERE reason IS NOT NULL"""

INFERRED_TYPES = f"""
WITH {_SPLIT_LINES_CTES}
SELECT file_name, column_no,
       CASE WHEN bool_and(regexp_full_match(v[column_no], '{_INTEGER_PATTERN}')) THEN 'bigint'
            WHEN NOT bool_and(regexp_full_match(v[column_no], '{_DECIMAL_PATTERN}')) THEN 'string'
            ELSE 'double' END AS inferred_type,
       count(*) AS row_count, count(v[column_no]) AS filled
FROM split, range(1, 13) AS numbers(column_no) WHERE dataset = 'train' AND is_whole GROUP BY ALL"""

# Assumes the files use the default column order.
LINE_STATUSES = f"""
WITH {ACCEPTED_LINES_CTES}
SELECT dataset, file_name, line_no,
       if(row_number() OVER (PARTITION BY dataset, passenger_id
                             ORDER BY file_name DESC, line_no DESC) = 1,
          'loaded', 'superseded') AS status,
       * EXCLUDE (dataset, file_name, line_no)
FROM accepted
UNION ALL BY NAME
SELECT dataset, file_name, line_no, reason AS status FROM judged WHERE reason IS NOT NULL"""

INFERRED_VALUES = f"""
WITH records AS (
    SELECT *, regexp_replace(line_text, chr(13) || '$', '') AS record
    FROM (SELECT 'train' AS dataset, * FROM train_csv_lines
          UNION ALL SELECT 'test', * FROM test_csv_lines)
),
split AS (
    SELECT *, [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN regexp_extract_all(record || ',', '({_FIELD_PATTERN}),', 1)] AS texts
    FROM records WHERE record <> '' AND regexp_full_match(record, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*')
),
cells AS (
    SELECT dataset, file_name, line.line_no, unnest(range(1, len(line.texts) + 1)) AS column_no,
           unnest(header.texts) AS column_name,
           unnest([CASE WHEN t NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') THEN t END
                   FOR t IN line.texts]) AS v
    FROM split AS line JOIN split AS header USING (dataset, file_name)
    WHERE header.line_no = 1 AND line.line_no > 1 AND len(line.texts) = len(header.texts)
),
typed AS (
    SELECT *, CASE WHEN bool_and(regexp_full_match(v, '{_INTEGER_PATTERN}')) OVER own THEN 'bigint'
                   WHEN NOT bool_and(regexp_full_match(v, '{_DECIMAL_PATTERN}')) OVER own THEN 'string'
                   ELSE 'double' END AS inferred_type
    FROM cells WINDOW own AS (PARTITION BY dataset, file_name, column_no)
)
SELECT * EXCLUDE (v), if(inferred_type = 'bigint', try_cast(v AS BIGINT), NULL) AS bigint_value,
       if(inferred_type = 'double', try_cast(v AS DOUBLE), NULL) AS double_value,
       if(inferred_type = 'string', v, NULL) AS string_value
FROM typed"""

# Passenger ids may be duplicated, so the feature pipeline uses a row number as a surrogate key.
LINE_PREDICTIONS = f"""
WITH {ACCEPTED_LINES_CTES}, people AS (
    SELECT * RENAME (passenger_id AS listed_id),
           row_number() OVER (ORDER BY dataset, file_name, line_no) AS passenger_id
    FROM accepted
), {SENTINEL_FEATURES}, {FULL_ENCODING},
training AS (SELECT *, 0 AS fold FROM encoded WHERE dataset = 'train'), {bayes_prediction_ctes([1], [-1])}
SELECT file_name, line_no, listed_id AS passenger_id, predicted AS survived
FROM people JOIN encoded USING (dataset, passenger_id) JOIN bayes_classes USING (slots)
WHERE dataset = 'test'"""
