"""DuckDB SQL reference implementations of the reports, used to compute expected results in tests."""

from chartmill.functions.clinical import REPORTING_YEAR
from chartmill.functions.duckdb_sql import (
    IS_ABNORMAL,
    age_group,
    rounded_percentage,
    to_valid_date,
    starts_with_month,
    union_all,
)
from chartmill.schemas import RESOURCE_KINDS

TABLE_SIZES = union_all(
    f"SELECT '{kind.table}' AS table_name, count(*) AS record_count FROM {kind.table}"
    for kind in RESOURCE_KINDS
)

GENDER_SHARES = f"""
    SELECT gender, count(*) AS total_patients, {rounded_percentage("count(*)", "(SELECT count(gender) FROM patients)")} AS percentage
    FROM patients WHERE gender IS NOT NULL GROUP BY ALL ORDER BY total_patients DESC, gender"""

AGE_BANDS = f"""
    SELECT {age_group("birth_date", REPORTING_YEAR)} AS age_group, count(*) AS total_patients
    FROM patients GROUP BY ALL ORDER BY total_patients DESC, age_group"""

REGION_TOTALS = union_all(
    f"""SELECT '{level}' AS level, {region_columns}, count(*) AS total_patients,
               count(*) FILTER (gender = 'female') AS female_patients,
               count(*) FILTER (gender = 'male') AS male_patients
        FROM patients GROUP BY ALL HAVING count(*) > 0"""
    for level, region_columns in {
        "city": "country, state, city",
        "state": "country, state, NULL",
        "country": "country, NULL, NULL",
        "all": "NULL, NULL, NULL",
    }.items()
)


def build_numeric_results_sql(observations: str = "observations") -> str:
    """Build a subquery for observations with a value and display name, adding `test_name` and `abnormal`."""
    return f"""(SELECT *, display AS test_name, {IS_ABNORMAL} AS abnormal FROM {observations}
                WHERE value IS NOT NULL AND display IS NOT NULL)"""


def build_lab_statistics_sql(observations: str) -> str:
    """Build a query for per-test statistics using exact decimal arithmetic, most frequent test first."""
    decimal_value = "value::VARCHAR::DECIMAL(38, 18)"
    scaled_sum = f"replace(sum({decimal_value})::VARCHAR, '.', '')::HUGEINT"
    divisor = "count(*)::HUGEINT * 10000000000000000"
    return f"""
        SELECT test_name, count(*) AS total_results,
               sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {divisor}) // (2 * {divisor})) / 100 AS avg_value,
               round(min({decimal_value}), 2)::DOUBLE AS min_value, round(max({decimal_value}), 2)::DOUBLE AS max_value, unit,
               count(*) FILTER (abnormal) AS abnormal_count, {rounded_percentage("abnormal_count", "total_results")} AS abnormal_rate
        FROM {build_numeric_results_sql(observations)} GROUP BY test_name, unit
        ORDER BY total_results DESC, test_name, unit NULLS FIRST"""


LAB_STATISTICS = build_lab_statistics_sql("observations")
LAB_SUMMARY = f"{LAB_STATISTICS} LIMIT 20"
TOP_LAB_TESTS = f"{LAB_STATISTICS} LIMIT 10"

ABNORMAL_RESULTS = f"""
    SELECT observation_id, patient_id, display AS test_name, value, unit, reference_low, reference_high, effective_date
    FROM observations WHERE {IS_ABNORMAL} ORDER BY effective_date DESC NULLS LAST, observation_id NULLS FIRST"""

ABNORMAL_COUNT = f"SELECT count(*) AS abnormal_count FROM ({ABNORMAL_RESULTS})"

MONTHLY_LAB_TRENDS = f"""
    WITH monthly AS (
        SELECT test_name, unit, left(effective_date, 7) AS month, count(*) AS total_results,
               count(*) FILTER (abnormal) AS abnormal_count, {rounded_percentage("abnormal_count", "total_results")} AS abnormal_rate
        FROM {build_numeric_results_sql()} WHERE {starts_with_month("effective_date")} GROUP BY test_name, unit, month
    )
    SELECT this.*, earlier.abnormal_rate AS previous_rate
    FROM monthly this LEFT JOIN monthly earlier
      ON this.test_name = earlier.test_name AND this.unit IS NOT DISTINCT FROM earlier.unit
     AND TRY_CAST(this.month || '-01' AS DATE) = TRY_CAST(earlier.month || '-01' AS DATE) + INTERVAL 1 MONTH"""

ABNORMAL_RATE_BY_DEMOGRAPHICS = f"""
    SELECT test_name, gender, age_group, count(*) AS total_results, count(DISTINCT patient_id) AS total_patients,
           count(*) FILTER (abnormal) AS abnormal_count, {rounded_percentage("abnormal_count", "total_results")} AS abnormal_rate
    FROM {build_numeric_results_sql()}
    LEFT JOIN (SELECT *, {age_group("birth_date", REPORTING_YEAR)} AS age_group FROM patients) USING (patient_id)
    GROUP BY test_name, gender, age_group"""

_SERIES = f"""
    SELECT *, row_number() OVER in_order AS place, count(*) OVER (PARTITION BY patient_id, test_name, unit) AS length,
           lag(value) OVER in_order AS previous_value, lag(effective_date) OVER in_order AS previous_date
    FROM {build_numeric_results_sql()}
    WHERE observation_id IS NOT NULL AND patient_id IS NOT NULL AND {to_valid_date("effective_date")} IS NOT NULL
    WINDOW in_order AS (PARTITION BY patient_id, test_name, unit ORDER BY effective_date, observation_id)"""

LATEST_LAB_RESULTS = f"""
    SELECT patient_id, test_name, unit, observation_id, effective_date, value, abnormal AS is_abnormal,
           previous_value, previous_date, length AS total_results
    FROM ({_SERIES}) WHERE place = length"""

ABNORMAL_STREAKS = f"""
    SELECT patient_id, test_name, unit, arg_min(observation_id, place) AS first_observation_id,
           min(effective_date) AS first_date, max(effective_date) AS last_date, count(*) AS streak_length,
           bool_or(place = length) AS ongoing
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY patient_id, test_name, unit ORDER BY place) AS streak
        FROM ({_SERIES}) WHERE abnormal
    )
    GROUP BY patient_id, test_name, unit, streak HAVING count(*) >= 3"""

_DATED_ENCOUNTERS = f"""
    (SELECT *, {to_valid_date("start_date")} AS first_day, {to_valid_date("end_date")} AS last_day FROM encounters)"""

ABNORMAL_FOLLOWUPS = f"""
    SELECT observation_id, o.patient_id, display AS test_name, effective_date, encounter_id AS next_encounter_id,
           start_date AS next_encounter_date, (first_day - day)::INT AS days_to_followup
    FROM (SELECT *, {to_valid_date("effective_date")} AS day FROM observations WHERE {IS_ABNORMAL}) o
    LEFT JOIN {_DATED_ENCOUNTERS} e ON e.patient_id = o.patient_id AND first_day > day AND encounter_id IS NOT NULL
    WHERE observation_id IS NOT NULL AND o.patient_id IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY observation_id ORDER BY first_day, encounter_id) = 1"""

_MEDICATION_COUNTS = """
    SELECT medication_name, count(*) AS total_prescriptions, count(*) FILTER (status = 'active') AS active,
           count(*) FILTER (status = 'cancelled') AS cancelled, count(*) FILTER (status = 'completed') AS completed
    FROM medications WHERE medication_name IS NOT NULL GROUP BY ALL ORDER BY 2 DESC, 1"""

MEDICATION_SUMMARY = f"{_MEDICATION_COUNTS} LIMIT 20"
TOP_MEDICATIONS = f"{_MEDICATION_COUNTS} LIMIT 15"

MEDICATION_STATUS_TOTALS = union_all(
    f"SELECT '{status}' AS status, sum({status})::BIGINT AS count FROM ({MEDICATION_SUMMARY}) HAVING count(*) > 0"
    for status in ("Active", "Cancelled", "Completed")
)

POLYPHARMACY_PATIENTS = """
    SELECT patient_id, count(*) AS active_prescriptions, count(DISTINCT medication_name) AS distinct_medications,
           string_agg(DISTINCT medication_name, ' | ' ORDER BY medication_name) AS medication_names
    FROM medications WHERE status = 'active' AND patient_id IS NOT NULL AND medication_name IS NOT NULL
    GROUP BY patient_id HAVING distinct_medications >= 5"""

MEDICATION_PAIRS = """
    WITH taken AS (
        SELECT *, count(*) OVER (PARTITION BY medication_name) AS patients
        FROM (SELECT DISTINCT patient_id, medication_name FROM medications)
        WHERE patient_id IS NOT NULL AND medication_name IS NOT NULL
    )
    SELECT a.medication_name AS medication_a, b.medication_name AS medication_b, count(*) AS patients_both,
           a.patients AS patients_a, b.patients AS patients_b,
           count(*) * (SELECT count(DISTINCT patient_id) FROM taken) / (a.patients * b.patients) AS lift
    FROM taken a JOIN taken b ON a.patient_id = b.patient_id AND a.medication_name < b.medication_name
    GROUP BY 1, 2, 4, 5 HAVING count(*) >= 2"""

DOSE_PROFILES = """
    SELECT medication_name, dose_unit, count(*) AS total_prescriptions, min(dose_value) AS min_dose,
           median(dose_value) AS median_dose, max(dose_value) AS max_dose,
           first(route ORDER BY uses DESC, route) AS usual_route
    FROM (
        SELECT *, count(route) OVER (PARTITION BY medication_name, dose_unit, route) AS uses
        FROM medications WHERE medication_name IS NOT NULL AND dose_value IS NOT NULL
    )
    GROUP BY medication_name, dose_unit"""


def build_monthly_encounters_sql(encounters: str) -> str:
    """Build a query for monthly encounter counts, in total and by class."""
    return f"""
        SELECT left(start_date, 7) AS month, count(*) AS total_encounters,
               count(*) FILTER (class = 'AMB') AS ambulatory,
               count(*) FILTER (class = 'IMP') AS inpatient, count(*) FILTER (class = 'EMER') AS emergency
        FROM {encounters} WHERE start_date IS NOT NULL GROUP BY ALL"""


ENCOUNTER_TRENDS = (
    f"{build_monthly_encounters_sql('encounters')} ORDER BY 1 DESC LIMIT 12"
)

ENCOUNTER_CLASS_BREAKDOWN = union_all(
    f"SELECT month, '{label}' AS encounter_class, {label} AS encounter_count FROM ({ENCOUNTER_TRENDS})"
    for label in ("ambulatory", "inpatient", "emergency")
)

PROVIDER_WORKLOAD = f"""
    SELECT month, provider, count(*) AS total_encounters, count(DISTINCT patient_id) AS total_patients,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY month) AS percentage,
           (rank() OVER (PARTITION BY month ORDER BY count(*) DESC))::INT AS workload_rank
    FROM (SELECT *, left(start_date, 7) AS month FROM encounters)
    WHERE provider IS NOT NULL AND {starts_with_month("month")} GROUP BY month, provider"""

LENGTH_OF_STAY = f"""
    SELECT class, location, count(*) AS total_encounters, count(days) AS measured_encounters, avg(days) AS avg_days,
           median(days)::DOUBLE AS median_days, max(days)::INT AS max_days
    FROM (SELECT *, CASE WHEN first_day <= last_day THEN last_day - first_day END AS days FROM {_DATED_ENCOUNTERS})
    GROUP BY class, location"""

READMISSIONS = f"""
    WITH admissions AS (SELECT * FROM {_DATED_ENCOUNTERS} WHERE class = 'IMP' AND patient_id IS NOT NULL)
    SELECT encounter_id, patient_id, start_date, end_date, next_day::VARCHAR AS next_admission_date,
           (next_day - last_day)::INT AS days_to_readmission, coalesce(next_day - last_day <= 30, false) AS readmitted
    FROM (
        SELECT *, (SELECT min(first_day) FROM admissions later
                   WHERE later.patient_id = stay.patient_id AND later.first_day > stay.last_day) AS next_day
        FROM admissions stay WHERE encounter_id IS NOT NULL AND first_day <= last_day
    )"""

CARE_EPISODES = f"""
    WITH periods AS (SELECT * FROM {_DATED_ENCOUNTERS} WHERE patient_id IS NOT NULL AND first_day <= last_day),
    openings AS (
        SELECT DISTINCT patient_id, start_date AS episode_start FROM periods p
        WHERE NOT EXISTS (SELECT 1 FROM periods q
                          WHERE q.patient_id = p.patient_id AND q.first_day < p.first_day AND p.first_day <= q.last_day)
    )
    SELECT p.patient_id, episode_start, max(end_date) AS episode_end, count(*) AS total_encounters,
           count(*) FILTER (class = 'IMP') AS inpatient_encounters
    FROM periods p ASOF JOIN openings o ON p.patient_id = o.patient_id AND p.start_date >= o.episode_start
    GROUP BY ALL"""

ENCOUNTER_ACTIVITY = f"""
    WITH records AS (
        SELECT patient_id, {to_valid_date("effective_date")} AS day, true AS is_result, {IS_ABNORMAL} AS abnormal
        FROM observations
        UNION ALL SELECT patient_id, {to_valid_date("authored_on")}, false, false FROM medications
    )
    SELECT encounter_id, e.patient_id, class, count(*) FILTER (is_result) AS observation_count,
           count(*) FILTER (abnormal) AS abnormal_count, count(*) FILTER (NOT is_result) AS medication_count
    FROM {_DATED_ENCOUNTERS} e LEFT JOIN records r ON r.patient_id = e.patient_id AND day BETWEEN first_day AND last_day
    WHERE encounter_id IS NOT NULL AND e.patient_id IS NOT NULL AND first_day <= last_day GROUP BY ALL"""

PATIENT_SUMMARY = f"""
    SELECT patient_id, gender,
           (SELECT count(*) FROM observations WHERE patient_id = p.patient_id) AS observation_count,
           (SELECT count(*) FROM observations WHERE patient_id = p.patient_id AND {IS_ABNORMAL}) AS abnormal_count,
           (SELECT count(*) FROM medications WHERE patient_id = p.patient_id) AS medication_count,
           (SELECT count(*) FROM medications WHERE patient_id = p.patient_id AND status = 'active')
               AS active_prescriptions,
           (SELECT count(*) FROM encounters WHERE patient_id = p.patient_id) AS encounter_count,
           (SELECT max(first_day)::VARCHAR FROM {_DATED_ENCOUNTERS} WHERE patient_id = p.patient_id)
               AS last_encounter_date
    FROM patients p WHERE patient_id IS NOT NULL"""

PATIENT_TIMELINE = f"""
    SELECT patient_id, row_number() OVER history AS event_no, event_date, event_type, record_id, label,
           (event_date::DATE - lag(event_date::DATE) OVER history)::INT AS days_since_previous
    FROM (
        SELECT patient_id, start_date AS event_date, 'encounter' AS event_type, encounter_id AS record_id, type AS label
        FROM encounters
        UNION ALL SELECT patient_id, authored_on, 'medication', medication_id, medication_name FROM medications
        UNION ALL SELECT patient_id, effective_date, 'observation', observation_id, display FROM observations
    )
    WHERE record_id IS NOT NULL AND patient_id IS NOT NULL AND {to_valid_date("event_date")} IS NOT NULL
    WINDOW history AS (PARTITION BY patient_id ORDER BY event_date, event_type, record_id)"""

RUN_HISTORY = (
    "SELECT * EXCLUDE (run_id) FROM run_log ORDER BY run_at DESC, run_id DESC LIMIT 20"
)

RUN_SUCCESS_RATE = f"""
    SELECT count(*) AS total_runs, count(*) FILTER (status = 'success') AS successful_runs,
           round_even(1000 * successful_runs / total_runs, 0) / 10 AS success_rate
    FROM ({RUN_HISTORY}) HAVING count(*) > 0"""

RUN_FAILURE_STREAKS = """
    WITH numbered AS (
        SELECT *, row_number() OVER in_order AS place, lead(run_at) OVER in_order AS next_at
        FROM run_log WINDOW in_order AS (PARTITION BY resource ORDER BY run_at, run_id)
    )
    SELECT resource, first(run_id ORDER BY place) AS first_run_id, min(run_at) AS first_failed_at,
           max(run_at) AS last_failed_at, count(*) AS failed_runs, last(next_at ORDER BY place) AS recovered_at
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY resource ORDER BY place) AS streak
        FROM numbered WHERE status <> 'success'
    )
    GROUP BY resource, streak"""
