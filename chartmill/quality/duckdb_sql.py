"""DuckDB reference queries that compute the expected data quality check output for tests."""

from chartmill.functions.duckdb_sql import to_valid_date, union_all
from chartmill.ingest.clean import CLEANING_RULES
from chartmill.ingest.duckdb_sql import select_cleaned, select_flattened
from chartmill.reports.duckdb_sql import build_numeric_results_sql
from chartmill.schemas import EVENT_KINDS, RESOURCE_KINDS

COLUMN_COMPLETENESS = union_all(
    f"""SELECT '{kind.table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
               count(*) - count({column}) AS null_rows, count(*) FILTER ({column}::VARCHAR = '') AS empty_rows,
               count(DISTINCT {column}) AS distinct_values
        FROM {kind.table}"""
    for kind in RESOURCE_KINDS
    for column in kind.record_columns
    if column != "is_abnormal"
)

DATE_QUALITY = union_all(
    rf"""SELECT '{table}' AS table_name, '{column}' AS column_name,
                CASE WHEN {column} IS NULL THEN 'missing' WHEN {to_valid_date(column)} IS NOT NULL THEN 'day'
                     WHEN regexp_full_match({column}, '\d{{4}}-(0[1-9]|1[0-2])') THEN 'month'
                     WHEN regexp_full_match({column}, '\d{{4}}') THEN 'year' ELSE 'invalid' END AS date_kind,
                count(*) AS total_rows, min({column}) AS min_text, max({column}) AS max_text
         FROM {table} GROUP BY date_kind"""
    for table, column in [
        *((kind.table, kind.date_column) for kind in RESOURCE_KINDS),
        ("encounters", "end_date"),
    ]
)

_EVENTS = union_all(
    f"SELECT '{kind.table}' AS table_name, patient_id, loaded_at, {to_valid_date(kind.date_column)} AS day FROM {kind.table}"
    for kind in EVENT_KINDS
)

ORPHAN_REFERENCES = f"""
    SELECT patient_id, count(*) FILTER (table_name = 'observations') AS observation_count,
           count(*) FILTER (table_name = 'medications') AS medication_count,
           count(*) FILTER (table_name = 'encounters') AS encounter_count, max(loaded_at) AS last_loaded_at
    FROM ({_EVENTS}) e
    WHERE patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = e.patient_id)
    GROUP BY patient_id"""

LOAD_LAG = f"""
    SELECT table_name, strftime(loaded_at, '%Y-%m') AS load_month, count(*) AS total_records,
           avg(days) AS avg_lag_days, max(days)::INT AS max_lag_days, count(*) FILTER (days > 30) AS late_records
    FROM (SELECT *, loaded_at::DATE - day AS days FROM ({_EVENTS})) WHERE day IS NOT NULL GROUP BY ALL"""

CLEANING_CHANGES = union_all(
    f"""WITH a AS MATERIALIZED ({select_flattened(kind.raw_table, kind)}),
             b AS MATERIALIZED (SELECT DISTINCT * FROM ({select_cleaned(kind.raw_table, kind)}))"""
    + union_all(
        f"""SELECT '{kind.table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
                   count(*) FILTER (a.{column} <> b.{column}) AS changed_rows,
                   count(*) FILTER (a.{column} IS NOT NULL AND b.{column} IS NULL) AS nulled_rows,
                   count(*) FILTER (a.{column} IS NULL AND b.{column} IS NOT NULL) AS filled_rows
            FROM a JOIN b USING (arrival_id)"""
        for column in CLEANING_RULES[kind]
    )
    for kind in RESOURCE_KINDS
)

LOAD_RECONCILIATION = union_all(
    f"""SELECT '{kind.table}' AS table_name, (SELECT count(*) FROM {kind.raw_table}) AS received,
               (SELECT count(*) FROM {kind.raw_table}) - count(*) AS rejected,
               count(id) - count(DISTINCT id) AS repeats,
               count(DISTINCT id) FILTER (is_stored) AS already_stored,
               count(DISTINCT id) FILTER (is_stored IS NOT TRUE) AS new_with_id, count(*) - count(id) AS new_without_id
        FROM (SELECT {kind.key} AS id, id IN (SELECT {kind.key} FROM {kind.table}) AS is_stored
              FROM ({select_cleaned(kind.raw_table, kind)}))"""
    for kind in RESOURCE_KINDS
)

IMPLAUSIBLE_DOSES = """
    SELECT medication_id, patient_id, medication_name, dose_unit, dose_value,
           median(dose_value) OVER alike AS median_dose, dose_value / median_dose AS times_median
    FROM medications WHERE medication_name <> '' AND dose_value IS NOT NULL
    WINDOW alike AS (PARTITION BY medication_name, dose_unit)
    QUALIFY count(*) OVER alike >= 5 AND median_dose > 0 AND (times_median >= 10 OR times_median <= 0.1)"""

RANGE_COVERAGE = f"""
    SELECT test_name, unit, count(*) AS total_results,
           count(*) FILTER (reference_low IS NOT NULL AND reference_high IS NOT NULL) AS both_bounds,
           count(*) FILTER ((reference_low IS NULL) <> (reference_high IS NULL)) AS one_bound,
           total_results - both_bounds - one_bound AS no_bounds,
           count(*) FILTER (reference_low > reference_high) AS swapped_bounds,
           100 * count(*) FILTER (abnormal) / nullif(both_bounds + one_bound, 0) AS ranged_abnormal_rate
    FROM {build_numeric_results_sql()} GROUP BY test_name, unit"""

UNIT_CONFLICTS = """
    SELECT code, unit, count(*) AS total_results, min(value) AS min_value, max(value) AS max_value,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY code) AS percentage,
           row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, unit NULLS FIRST) = 1 AS is_main_unit
    FROM observations WHERE code IS NOT NULL AND value IS NOT NULL
    GROUP BY code, unit QUALIFY count(*) OVER (PARTITION BY code) >= 2"""

VALUE_OUTLIERS = f"""
    WITH quartiles AS (
        SELECT test_name, unit, sorted[ceil(len(sorted) / 4)::INT] AS q1, sorted[ceil(3 * len(sorted) / 4)::INT] AS q3
        FROM (SELECT test_name, unit, list(value ORDER BY value) AS sorted FROM {build_numeric_results_sql()} GROUP BY ALL)
        WHERE len(sorted) >= 20
    )
    SELECT observation_id, patient_id, r.test_name, r.unit, value, q1, q3
    FROM {build_numeric_results_sql()} r JOIN quartiles q ON r.test_name = q.test_name AND r.unit IS NOT DISTINCT FROM q.unit
    WHERE value < q1 - 3 * (q3 - q1) OR value > q3 + 3 * (q3 - q1)"""

# DuckDB's levenshtein operates on bytes, so an edit distance of one code point is checked explicitly.
DUPLICATE_CLUSTERS = f"""
    WITH RECURSIVE people AS (
        SELECT patient_id, birth_date, lower(full_name) AS name FROM patients
        WHERE patient_id IS NOT NULL AND full_name <> 'Unknown' AND {to_valid_date("birth_date")} IS NOT NULL
    ),
    links AS MATERIALIZED (
        SELECT a.patient_id, b.patient_id AS other FROM people a JOIN people b USING (birth_date)
        WHERE a.name = b.name OR list_bool_or([
            left(a.name, i) = left(b.name, i)
                AND list_has_any([a.name[i + 1:], a.name[i + 2:]], [b.name[i + 1:], b.name[i + 2:]])
            FOR i IN range(length(a.name) + 1)
        ])
    ),
    connected AS (
        SELECT patient_id, other FROM links
        UNION SELECT c.patient_id, l.other FROM connected c JOIN links l ON l.patient_id = c.other
    )
    SELECT patient_id, min(other) AS cluster_id, count(*) AS cluster_size
    FROM connected GROUP BY patient_id HAVING count(*) >= 2"""
