"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from chartmill.functions.duckdb_sql import starts_with_month
from chartmill.reports.duckdb_sql import build_numeric_results_sql
from chartmill.reports.estimates import (
    approx_active_patients,
    approx_lab_percentiles,
    approx_patients_per_test,
)
from tests.comparing import connect_duckdb, collect_rows


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.03)


def test_patients_per_test(spark, folder):
    exact = connect_duckdb(folder).sql(
        "SELECT display, count(*), count(DISTINCT patient_id) FROM observations WHERE display IS NOT NULL GROUP BY 1"
    )
    expected = [
        (name, results, approx_count(patients))
        for name, results, patients in sorted(exact.fetchall())
    ]
    assert sorted(collect_rows(approx_patients_per_test(spark, folder))) == expected


def test_active_patients(spark, folder):
    exact = connect_duckdb(folder).sql(f"""WITH records AS (
                SELECT patient_id, (left(day, 7) || '-01')::DATE AS month
                FROM (SELECT patient_id, effective_date AS day FROM observations
                      UNION ALL SELECT patient_id, authored_on FROM medications
                      UNION ALL SELECT patient_id, start_date FROM encounters)
                WHERE patient_id IS NOT NULL AND {starts_with_month("day")})
            SELECT strftime(month, '%Y-%m'), count(*), count(DISTINCT patient_id),
                   (SELECT count(DISTINCT patient_id) FROM records
                    WHERE month BETWEEN r.month - INTERVAL 11 MONTH AND r.month)
            FROM records r GROUP BY month ORDER BY month""")
    expected = [
        (month, records, approx_count(monthly), approx_count(trailing_year))
        for month, records, monthly, trailing_year in exact.fetchall()
    ]
    assert sorted(collect_rows(approx_active_patients(spark, folder))) == expected


def test_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact = connect_duckdb(folder).sql(
        f"SELECT test_name, unit, list(value ORDER BY value) FROM {build_numeric_results_sql()} GROUP BY ALL"
    )
    values_by_test = {(name, unit): values for name, unit, values in exact.fetchall()}
    for name, unit, result_count, *estimates in collect_rows(
        approx_lab_percentiles(spark, folder)
    ):
        values = values_by_test.pop((name, unit))
        assert result_count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.025, 0.5, 0.975), estimates, strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.002 * result_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * result_count
                <= max_rank + tolerance
            )
    assert values_by_test == {}
