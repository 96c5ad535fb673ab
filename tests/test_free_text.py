"""Tests for lab labels, patient names and dosage instructions. All examples, including mojibake, are synthetic."""

from time import perf_counter

import pytest
from pyspark.sql import functions as F

from chartmill.quality.dosage import compute_daily_amounts, parse_dosage_instructions
from chartmill.quality.duplicates import cluster_patients
from chartmill.quality.labels import (
    harmonize_labels,
    harmonized_lab_summary,
    map_labels,
)
from chartmill.reports.labs import compute_lab_statistics
from chartmill.sources.datasets import read_table
from tests.building import make_table_df
from tests.comparing import collect_rows

# Maps (code, display, unit) to the expected (test_code, test_name, test_unit, matched_by).
LABEL_CASES = {
    ("v", "Vélorin, serum", "µg/L"): ("v", "Vélorin, serum", "µg/L", "code"),
    ("v", "", "µg/l"): ("v", "Vélorin, serum", "µg/L", "code"),
    ("v", None, None): ("v", "Vélorin, serum", "µg/L", "code"),
    (None, "VÃ\x83Â©LORIN  serum ≥", "Âµg/L"): ("v", "Vélorin, serum", "µg/L", "name"),
    ("", "Vélor.", ""): ("v", "Vélorin, serum", "µg/L", "abbreviation"),
    ("t", "Body temperature", "°C"): ("t", "Body temperature", "°C", "code"),
    ("t", "Body temperature", "°F"): ("t", "Body temperature", "°F", "code"),
    ("t", "Body temperature", None): ("t", "Body temperature", None, "code"),
    ("t", "Body .", "°C"): ("t", "Body temperature", "°C", "code"),
    ("w", "Body weight", "kg"): ("w", "Body weight", "kg", "code"),
    ("w", "Body .", "kg"): ("w", "Body weight", "kg", "code"),
    (None, "Body .", "KG"): ("w", "Body weight", "kg", "name"),
    (None, "Bod.", "kg"): ("w", "Body weight", "kg", "abbreviation"),
    (None, "Bod.", None): (None, "Bod.", None, "spelling"),
    (None, "CD4+", None): (None, "CD4+", None, "spelling"),
    (None, "cd4+ ", None): (None, "CD4+", None, "spelling"),
    (None, "CD4", None): (None, "CD4", None, "spelling"),
    (None, " ", "kg"): (None, None, "kg", "none"),
}

# Maps each instruction to the expected (schedule, doses_per_day, daily_amount) for a dose of 10.
INSTRUCTION_CASES = {
    "every morning": ("regular", 1, 10),
    " Every\tMorning ": ("regular", 1, 10),
    "morning and night": ("regular", 2, 20),
    "every 8 hours": ("regular", 3, 30),
    "1-0-2": ("regular", 2, 30),
    "½-0-½-1": ("regular", 3, 20),
    "½ at bedtime": ("regular", 1, 5),
    "1½ tablets in the afternoon": ("regular", 1, 15),
    "once a week": ("regular", 1 / 7, 10 / 7),
    "every other day at night": ("regular", 0.5, 5),
    "Take two tablets three times daily": ("regular", 3, 60),
    "1 tab b.i.d.": ("regular", 2, 20),
    "3x per day": ("regular", 3, 30),
    "Apply 2 drops twice daily": ("regular", 2, 40),
    "twice daily, 2 tablets": ("regular", 2, 40),
    "ten tablets daily": ("regular", 1, 100),
    "2 tablets in the morning and 1 at night": ("regular", 2, 30),
    "1 tablet every Monday morning": ("regular", 1 / 7, 10 / 7),
    "5 tabs every Tuesday and Friday": ("regular", 2 / 7, 100 / 7),
    "twice a week, on Monday and Friday": ("regular", 2 / 7, 20 / 7),
    "one and a half vials twice daily, morning and evening; do not drive.": (
        "regular",
        2,
        30,
    ),
    "2 1/2 tabs every twelve hrs for 60 days": ("regular", 2, 50),
    "half a tablet daily at 8:00 and 20:00": ("regular", 2, 10),
    "daily at 8 am, six ampoules": ("regular", 1, 60),
    "Take ¼ tablet QOD": ("regular", 0.5, 1.25),
    "3 tablets a day": ("regular", 1, 30),
    "2 caps PRN, at most four doses in 24 hours": ("as_needed", 4, 80),
    "1-2 tablets daily": ("unrecognized", None, None),
    "one or two tablets daily": ("unrecognized", None, None),
    "1 tablet 2-3 times a day": ("unrecognized", None, None),
    "1 tablet every 4 to 6 hours": ("unrecognized", None, None),
    "1 tablet twice daily 30": ("unrecognized", None, None),
    "thirty drops daily": ("unrecognized", None, None),
    "20 mg daily": ("unrecognized", None, None),
    "2 tablets": ("unrecognized", None, None),
    "when needed, at most 3 a day": ("as_needed", 3, 30),
    "2 puffs q4-6h PRN, max 8 puffs per day": ("as_needed", 4, 80),
    "as needed": ("as_needed", None, None),
    "Taper as follows:\n4 daily": ("changing", None, None),
    "daily " + "with water " * 500 + "then weekly": ("changing", None, None),
    "from 2024-1-1": ("unrecognized", None, None),
    "every 0 hours": ("unrecognized", None, None),
    "": ("missing", None, None),
    None: ("missing", None, None),
}


def test_labels_map_to_canonical_lab_tests(spark):
    common_labels = [("v", "Vélorin, serum", "µg/L"), ("w", "Body weight", "kg")] * 3
    rows = [
        dict(zip(("code", "display", "unit"), label))
        for label in [*LABEL_CASES, *common_labels]
    ]
    mapped = collect_rows(
        map_labels(make_table_df(spark, "observations", rows)).drop("total_results")
    )
    assert len(mapped) == len(LABEL_CASES)
    assert {row[:3]: row[3:] for row in mapped} == LABEL_CASES


def test_label_mapping_handles_repeated_encoding_errors(spark):
    names = ["Vélorin"]
    for _ in range(9):
        names.append(names[-1].encode().decode("latin-1"))
    rows = [{"code": "v", "display": "Vélorin"}, *({"display": name} for name in names)]
    mapped_df = map_labels(make_table_df(spark, "observations", rows))
    assert set(collect_rows(mapped_df, "test_code", "test_name")) == {("v", "Vélorin")}


def test_long_names_and_labels_match_quickly_without_truncation(spark):
    name = "abcdefghi😀" * 10_000
    start_time = perf_counter()
    names = [name, name[:500] + name[501:], name[:-1] + "x", "xx" + name[2:]]
    patients = [
        {"patient_id": str(n), "full_name": text, "birth_date": "1980-01-02"}
        for n, text in enumerate(names)
    ]
    clusters = collect_rows(
        cluster_patients(make_table_df(spark, "patients", patients))
    )
    assert sorted(clusters) == [("0", "0", 3), ("1", "0", 3), ("2", "0", 3)]
    labels_df = make_table_df(
        spark,
        "observations",
        [{"code": "c", "display": name}, {"display": name[:70_001] + "."}],
    )
    assert sorted(collect_rows(map_labels(labels_df), "test_code", "matched_by")) == [
        ("c", "abbreviation"),
        ("c", "code"),
    ]
    assert perf_counter() - start_time < 90


def test_masked_codes_are_recovered_from_names(spark, large_sample):
    coded_df = read_table(spark, large_sample, "observations").filter(
        "code IS NOT NULL AND display != ''"
    )
    is_masked = F.pmod(F.hash("observation_id"), F.lit(4)) == 0
    masked_df = coded_df.withColumns(
        {"true_code": F.col("code"), "code": F.when(~is_masked, F.col("code"))}
    )
    match_counts = dict(
        collect_rows(
            harmonize_labels(masked_df)
            .filter(is_masked)
            .groupBy(F.col("code") == F.col("true_code"))
            .count()
        )
    )
    assert match_counts[True] > 0.995 * sum(match_counts.values())
    assert match_counts.get(False, 0) < 0.0005 * sum(match_counts.values())


@pytest.mark.parametrize("snapshot", ["awkward", "empty"])
def test_harmonize_labels_preserves_row_count(spark, request, either_size, snapshot):
    observations_df = read_table(
        spark, request.getfixturevalue(snapshot), "observations"
    )
    assert harmonize_labels(observations_df).count() == observations_df.count()


def test_harmonized_summary_merges_groups_without_losing_results(spark, sample):
    raw_df = compute_lab_statistics(read_table(spark, sample, "observations"))
    harmonized_df = harmonized_lab_summary(spark, sample)
    (raw_group_count, raw_result_count), (group_count, result_count) = (
        summary_df.agg(F.count("*"), F.sum("total_results")).first()
        for summary_df in (raw_df, harmonized_df)
    )
    assert group_count < raw_group_count / 2 and result_count >= raw_result_count


def test_parses_dosage_instructions(spark):
    rows = [{"frequency": text, "dose_value": 10.0} for text in INSTRUCTION_CASES]
    amounts_df = compute_daily_amounts(make_table_df(spark, "medications", rows))
    parsed = {
        row[0]: row[1:]
        for row in collect_rows(
            amounts_df, "frequency", "schedule", "doses_per_day", "daily_amount"
        )
    }
    assert parsed == {
        text: pytest.approx(expected) for text, expected in INSTRUCTION_CASES.items()
    }


@pytest.mark.parametrize("snapshot", ["sample", "awkward", "empty"])
def test_dosage_parser_preserves_and_recognizes_all_prescriptions(
    spark, request, either_size, snapshot
):
    data_dir = request.getfixturevalue(snapshot)
    recognized_df = parse_dosage_instructions(spark, data_dir).filter(
        "schedule != 'unrecognized'"
    )
    assert recognized_df.count() == read_table(spark, data_dir, "medications").count()


def test_free_text_orders_are_parsed_unless_ambiguous(spark, sample):
    parsed_df = compute_daily_amounts(
        spark.read.parquet(f"{sample}/pharmacy_orders.parquet")
    )
    schedule_counts = dict(collect_rows(parsed_df.groupBy("schedule").count()))
    assert schedule_counts["unrecognized"] < 0.12 * sum(schedule_counts.values())
    assert parsed_df.filter(
        r"schedule = 'regular' AND lower(frequency) RLIKE '\\b(or|to \\d|directed|then)\\b'"
    ).isEmpty()
