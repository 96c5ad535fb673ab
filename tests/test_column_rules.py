"""Unit tests for the column expressions. The mojibake and malformed strings are synthetic test data."""

from datetime import UTC, date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext
from itertools import permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from chartmill.functions.clinical import (
    age_group,
    is_abnormal,
    local_patient_id,
    strip_patient_prefix,
)
from chartmill.functions.dates import date_kind, normalize_date, real_day
from chartmill.functions.numbers import parse_number, rounded_percentage
from chartmill.functions.text import (
    WHITESPACE,
    fill_code,
    fold_code,
    repair_encoding,
    strip,
)
from chartmill.operators.means import aggregate_digit_subtotals, with_rounded_mean
from tests.building import make_df
from tests.comparing import collect_rows


@pytest.fixture
def check(spark):
    def assert_mapping(transform, cases: dict) -> None:
        input_df = make_df(
            spark, "text string", [(text,) for text in cases]
        ).repartition(1)
        assert (
            dict(collect_rows(input_df.select("text", transform(F.col("text")))))
            == cases
        )

    return assert_mapping


def make_identity_mapping(*texts) -> dict:
    return {text: text for text in texts}


def test_repairs_one_layer_of_mojibake(check):
    repaired = {
        "JosÃ©": "José",
        "Âµg": "µg",
        "JosÃ\x83Â©": "JosÃ©",
        "ð\x9f\x98\x80": "😀",
    }
    invalid_utf8 = ["José", "Ã", "À\x80", "í\xa0\x80"]
    check(
        repair_encoding,
        repaired
        | make_identity_mapping(
            *invalid_utf8, "李", "JosÃ© 李", "Oâ€™Neil", "plain", "", None
        ),
    )


def test_strips_unicode_whitespace(check):
    assert set(WHITESPACE) == {
        chr(code) for code in range(0x10000) if chr(code).isspace()
    }
    check(
        strip,
        {
            f"{WHITESPACE}à b{WHITESPACE}": "à b",
            WHITESPACE: "",
            **make_identity_mapping("Å", "", None),
        },
    )


def test_codes_are_normalized_or_default_to_unknown(check):
    check(
        fold_code,
        {" Male\t": "male", "ÄCTIVE": "äctive", "": "", " ": "", None: "unknown"},
    )
    check(
        fill_code,
        {"": "unknown", None: "unknown", **make_identity_mapping(" amb", "IMP")},
    )


def test_normalizes_dates_without_timezone_conversion(check):
    date_variants = [
        "2024-03-05T23:30:00-05:00",
        "2024-03-05T10:00:00.123Z",
        "2024-03-05T10:00",
        "2024-3-5",
        "2024-3-5T1:2:3",
        "2024-3-05T23:59:59.5+0530",
    ]
    check(normalize_date, dict.fromkeys(date_variants, "2024-03-05"))


def test_unparseable_dates_keep_at_most_ten_characters(check):
    truncated = {
        "05.03.2024": "05",
        "not a date at all": "not a date",
        "2024-3-5T24:00:00": "2024-3-5T2",
        ".5": "",
    }
    check(
        normalize_date,
        {
            "": None,
            **truncated,
            **make_identity_mapping(
                None, "1980", "1980-07", "2024-02-30", "2024-2-30", "2024-3-5\n"
            ),
        },
    )


def test_date_parsing_requires_valid_iso_date(check):
    invalid_dates = [
        "2023-02-29",
        "2024-2-29",
        "2024-02-29\n",
        " 2024-02-29",
        "2024",
        "0000-01-01",
        "２０２４-02-29",
        "",
        None,
    ]
    check(real_day, {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_dates)})
    check(
        date_kind,
        {
            "2024-02-29": "day",
            "2024-02": "month",
            "2024": "year",
            "2024-13": "invalid",
            None: "missing",
        },
    )


def test_patient_references_are_resolved(check):
    resolved = {
        "Patient/7": "7",
        "Patient/7/_history/2": "7/_history/2",
        "PatPatient/ient/7\t": "7",
        " ": "",
    }
    unresolved = dict.fromkeys(
        ["Patient/", "Patient/http1", "http://x/Patient/7", "", None]
    )
    check(
        lambda text: local_patient_id(strip_patient_prefix(text)),
        resolved | unresolved | make_identity_mapping("Group/1", "urn:uuid:a"),
    )


def test_parse_number_accepts_only_numeric_strings(check):
    non_numeric = [
        "abc",
        "",
        "NaN",
        "Infinity",
        "<5.0",
        "5,5",
        "1.5d",
        "0x1p3",
        "1 2",
        ".",
        None,
    ]
    check(
        parse_number,
        {
            "1.5": 1.5,
            "1e3": 1000.0,
            "\xa0-.5\n": -0.5,
            "+7.": 7.0,
            **dict.fromkeys(non_numeric),
        },
    )


def test_age_bands_use_birth_year(check):
    bands = {
        "Under 18": ["2008-01-01", "2030"],
        "18-35": ["2007-12-31", "1990"],
        "36-55": ["1989", "1970-06"],
        "Over 55": ["1969", "not a date", "", "03/14/2024"],
        "Unknown": [None],
    }
    check(
        lambda text: age_group(text, 2025),
        {text: band for band, texts in bands.items() for text in texts},
    )


def test_age_group_defaults_to_current_year(check):
    year = datetime.now(UTC).year
    check(age_group, {str(year - 17): "Under 18", str(year - 18): "18-35"})


def test_abnormal_flag_is_never_null(spark):
    abnormal = [(4, 5, 9), (10, 5, 9), (10, None, 9), (-1, 0, None), (7, 9, 5)]
    normal = [(5, 5, 9), (9, 5, 9), (7, None, 9), (7, None, None), (None, 5, 9)]
    results_df = make_df(
        spark, "value double, low double, high double", abnormal + normal
    )
    flags_df = results_df.select(
        is_abnormal(results_df.value, results_df.low, results_df.high)
    )
    assert collect_rows(flags_df) == [(True,)] * 5 + [(False,)] * 5


@pytest.mark.parametrize(
    ("half_even", "mode"), [(False, ROUND_HALF_UP), (True, ROUND_HALF_EVEN)]
)
def test_percentages_are_rounded_exactly(spark, half_even, mode):
    df = make_df(
        spark,
        "part bigint, whole bigint",
        [(part, whole) for whole in (1, 3, 16, 80, 2000) for part in range(whole + 1)],
    )
    for part, whole, actual in collect_rows(
        df.select("*", rounded_percentage(df.part, df.whole, half_even))
    ):
        assert actual == float(
            (Decimal(100 * part) / whole).quantize(Decimal("0.1"), mode)
        )


def compute_group_means(spark, groups: list[list[float]]) -> list[float]:
    values_df = make_df(
        spark,
        "group bigint, value double",
        [(group, value) for group, values in enumerate(groups) for value in values],
    )
    means_df = with_rounded_mean(
        aggregate_digit_subtotals(values_df.repartition(5), ["group"], "value"),
        ["group"],
        "mean",
    )
    return [mean for _, mean in sorted(collect_rows(means_df))]


def test_means_match_exact_decimal_arithmetic(spark):
    rng = Random(0)
    rounding_boundary_groups = [
        [1.005],
        [-1.005],
        [1.0049999999999997],
        [0.1, 0.2, 0.015],
        [1.0050001, 1.0049999],
        [-2.67500000001, -2.67499999999],
        [123456789012.345],
        [999999999999.0, -999999999998.99],
        [0.004999999999999999],
        [-0.001],
    ]
    random_groups = [
        [
            round(rng.uniform(-1, 3) * 10 ** rng.randrange(11), rng.randrange(12))
            for _ in range(rng.randrange(1, 5))
        ]
        for _ in range(500)
    ]
    extreme_magnitude_groups = [
        *map(list, permutations([1e17, 3.0, -1e17])),
        [1.7976931348623157e308] * 3,
        [2e23, 0.015, -1e23, -1e23],
        [0.01, -5e-324],
        [-0.01, 1e-30],
        *(
            [rng.uniform(-1, 1) * 10.0 ** rng.randrange(-30, 300) for _ in range(3)]
            for _ in range(100)
        ),
    ]
    groups = rounding_boundary_groups + random_groups + extreme_magnitude_groups
    with localcontext(prec=800):
        exact_means = [
            sum(Decimal(repr(value)) for value in group) / len(group)
            for group in groups
        ]
        assert compute_group_means(spark, groups) == [
            float(mean.quantize(Decimal("0.01"), ROUND_HALF_UP)) for mean in exact_means
        ]


def test_means_handle_large_and_infinite_values(spark):
    assert compute_group_means(
        spark, [[1e300, 3e300], [float("inf"), 1.0], [1e12, 0.0]]
    ) == [2e300, float("inf"), 5e11]
