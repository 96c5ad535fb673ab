"""Harmonize lab test labels across spelling variants, abbreviations and mojibake.

Observations are first reduced to their distinct labels, so all matching runs on the deduplicated set.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.text import null_if_empty, repair_encoding, strip
from chartmill.operators.quantiles import compute_weighted_mode
from chartmill.operators.skew import LookupTable
from chartmill.reports.labs import summarize_labs
from chartmill.sources.datasets import read_table
from chartmill.sources.scratch import materialize

LABEL_COLUMNS = ("code", "display", "unit")

# A name maps to a code if at least this fraction of the coded results with that name use the code.
MIN_AGREEMENT = 0.95

_MIN_ABBREVIATION_LENGTH = 3


def map_labels(observations: DataFrame) -> DataFrame:
    """Map each distinct (code, display, unit) label to its canonical test.

    `matched_by` records the first matching rule that applies:

    - code: the label already has a code.
    - name: coded results with the same name, or the same name and unit, agree on a code. Case,
      whitespace, punctuation and mojibake are ignored.
    - abbreviation: the name ends in a dot and is a prefix of exactly one coded test's name, either
      overall or among tests with the same unit.
    - spelling: no code matches, so the label is grouped only with labels that share its normalized name.
    - none: the label has neither a code nor a name.

    `test_name` and `test_unit` are the test's most frequent spellings. A missing unit is filled in
    if the test has only one unit. Different units are kept separate because values are never converted.
    """
    test_key = F.coalesce(
        F.concat(F.lit("code "), "test_code"), F.concat(F.lit("name "), "name_key")
    )
    matched_labels = materialize(
        _match_codes(materialize(_get_distinct_labels(observations))).withColumn(
            "test", test_key
        )
    )
    # Use an abbreviation as the canonical name only if the test has no full name.
    weighted_labels = matched_labels.withColumn(
        "weight", F.when(F.col("is_abbreviated"), 0).otherwise(F.col("total_results"))
    )
    canonical_names = compute_weighted_mode(
        weighted_labels, ["test"], "name", "weight"
    ).withColumnRenamed("name", "test_name")
    canonical_units = compute_weighted_mode(
        matched_labels, ["test", "unit_key"], "unit_name", "total_results"
    )
    fallback_units = canonical_units.groupBy("test").agg(
        F.when(F.count("*") == 1, F.min("unit_name")).alias("only_unit")
    )
    return (
        matched_labels.withColumnRenamed("unit_name", "own_unit")
        .join(canonical_names, "test", "left")
        .join(canonical_units, ["test", "unit_key"], "left")
        .join(fallback_units, "test", "left")
        .withColumn("test_unit", F.coalesce("unit_name", "only_unit", "own_unit"))
        .select(
            *LABEL_COLUMNS,
            "total_results",
            "test_code",
            "test_name",
            "test_unit",
            "matched_by"
        )
    )


def _repair_mojibake(text: Column) -> Column:
    """Repair mojibake. Unlike the cleaning step, this handles text mis-decoded repeatedly or only in some words."""

    def repair_word(word: Column) -> Column:
        # Each pass at least halves the non-ASCII characters, so word length bounds the number of passes needed.
        passes = F.sequence(F.lit(0), F.log2(F.length(word) + 1).cast("int"))
        return F.aggregate(passes, word, lambda acc, _: repair_encoding(acc))

    return F.array_join(F.transform(F.split(text, " "), repair_word), " ")


def _get_distinct_labels(observations: DataFrame) -> DataFrame:
    labels = observations.groupBy(*LABEL_COLUMNS).agg(
        F.count("*").alias("total_results")
    )
    cleaned_labels = labels.withColumns(
        {
            "own_code": null_if_empty(strip(F.col("code"))),
            "name": null_if_empty(strip(_repair_mojibake(F.col("display")))),
            "unit_name": null_if_empty(strip(_repair_mojibake(F.col("unit")))),
        }
    )
    # Keep +, % and # because they distinguish tests, e.g. 'CD4+' or 'Neutrophils %' vs. 'Neutrophils #'.
    normalized_name = F.trim(
        F.regexp_replace(F.lower("name"), r"[^\p{L}\p{M}\p{N}+%#]+", " ")
    )
    keyed_labels = cleaned_labels.withColumns(
        {"name_key": null_if_empty(normalized_name), "unit_key": F.lower("unit_name")}
    )
    return keyed_labels.withColumn("is_abbreviated", F.col("name").endswith("."))


def _with_consensus_code(
    labels: DataFrame, coded_labels: DataFrame, min_agreement: float, output_column: str
) -> DataFrame:
    """Add the consensus code from `coded_labels` as `output_column`, matching on name and unit, then on name alone."""
    consensus_code = F.when(
        F.max("votes") >= F.sum("votes") * min_agreement, F.max_by("own_code", "votes")
    )
    for column, join_keys in {
        "with_unit": ["name_key", "unit_key"],
        "without_unit": ["name_key"],
    }.items():
        votes = coded_labels.groupBy(*join_keys, "own_code").agg(
            F.sum("total_results").alias("votes")
        )
        labels = labels.join(
            votes.groupBy(*join_keys).agg(consensus_code.alias(column)),
            join_keys,
            "left",
        )
    return labels.withColumn(
        output_column, F.coalesce("with_unit", "without_unit")
    ).drop("with_unit", "without_unit")


def _match_codes(labels: DataFrame) -> DataFrame:
    coded_labels = labels.filter(
        F.col("own_code").isNotNull() & F.col("name_key").isNotNull()
    )
    # Generate name prefixes only at the lengths of abbreviations that share the same leading characters.
    blocking_key = F.left("name_key", F.lit(_MIN_ABBREVIATION_LENGTH)).alias("opening")
    name_length = F.length("name_key")
    abbreviations = labels.filter(
        F.col("is_abbreviated") & (name_length >= _MIN_ABBREVIATION_LENGTH)
    )
    prefixes = (
        coded_labels.select("*", blocking_key)
        .join(
            abbreviations.select(blocking_key, name_length.alias("length")).distinct(),
            "opening",
        )
        .filter(F.col("length") <= name_length)
        .withColumn("name_key", F.left("name_key", "length"))
    )
    name_matches = _with_consensus_code(labels, coded_labels, MIN_AGREEMENT, "by_name")
    candidates = _with_consensus_code(name_matches, prefixes, 1.0, "by_beginning")
    code_rules = {
        "code": F.col("own_code"),
        "name": F.col("by_name"),
        "abbreviation": F.when(F.col("is_abbreviated"), F.col("by_beginning")),
    }
    match_rules = {**code_rules, "spelling": F.col("name_key")}
    matched_by = F.coalesce(
        *(F.when(value.isNotNull(), rule) for rule, value in match_rules.items()),
        F.lit("none")
    )
    test_code = F.coalesce(*code_rules.values())
    return candidates.select(
        *labels.columns, test_code.alias("test_code"), matched_by.alias("matched_by")
    )


def harmonize_labels(observations: DataFrame) -> DataFrame:
    """Replace each observation's code, display and unit with the canonical values for its test."""
    mapping = LookupTable(
        map_labels(observations).drop("total_results", "matched_by"), LABEL_COLUMNS
    )
    replacements = {
        "code": F.col("test_code"),
        "display": F.col("test_name"),
        "unit": F.col("test_unit"),
    }
    return (
        mapping.join(observations)
        .withColumns(replacements)
        .select(*observations.columns)
    )


def harmonize_test_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mapping from each stored test label to its canonical name and unit."""
    return map_labels(read_table(spark, folder, "observations"))


def harmonized_lab_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lab summary for all tests after harmonizing their labels."""
    return summarize_labs(
        harmonize_labels(read_table(spark, folder, "observations")), limit=None
    )
