"""Parse English free-text dosage instructions and detect dose outliers. For analysis only, never for dispensing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.text import null_if_empty
from chartmill.operators.quantiles import compute_summary_stats
from chartmill.operators.skew import LookupTable
from chartmill.sources.datasets import read_table

_PRESCRIPTION_COLUMNS = (
    "medication_id",
    "patient_id",
    "medication_name",
    "dose_unit",
    "dose_value",
)

_NUMBER_PATTERN = r"\d++(?:\.\d++)?"
_HOURS_PER_PERIOD = {"hour": 1, "day": 24, "week": 7 * 24, "month": 30 * 24}
_DOSAGE_FORM_PATTERN = r"(?:tab(?:let)?|cap(?:sule)?|pill|puff|drop|spray|pump|vial|ampo?ule|sachet|patch|dose)(?:e?s)?\b"
_NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
    "seventeen eighteen nineteen twenty"
).split()
_FRACTIONS = {
    r"½|\b1/2\b|\b(?:a )?half\b": "5",
    r"¾|\b3/4\b": "75",
    r"¼|\b1/4\b|\b(?:a )?quarter\b": "25",
}

# Normalization rules for number words, fractions and prescription abbreviations, applied in this order.
_TEXT_REPLACEMENTS = {
    r"\bone[- ](half|quarter)\b": "$1",
    **{rf"\b{word}\b": str(number) for number, word in enumerate(_NUMBER_WORDS)},
    **{
        rf"\b(\d+)(?: and)? ?(?:{fraction})": f"$1.{digits}"
        for fraction, digits in _FRACTIONS.items()
    },
    **{
        rf" ?(?:{fraction})(?: of)?(?: an?\b)?": f" 0.{digits}"
        for fraction, digits in _FRACTIONS.items()
    },
    r"\bonce\b": "1 times",
    r"\btwice\b": "2 times",
    r"\bthrice\b": "3 times",
    r"(\d) ?(?:x|time)\b": "$1 times",
    r"\bb\.?i\.?d\b": "2 times a day",
    r"\bt\.?i\.?d\b": "3 times a day",
    r"\bq\.?i\.?d\b": "4 times a day",
    r"\bq\.?o\.?d\b": "every 2 days",
    r"\bq ?(\d+(?:-\d+)?) ?h(?:rs?)?\b": "every $1 hours",
    r"(\d) ?h(?:rs?)?\b": "$1 hours",
    r"\b(?:q\.?)?h\.?s\b|\bnightly\b": "at night",
    r"\bq\.?a\.?m\b": "in the morning",
    r"\bevery other\b": "every 2",
    r"\bq\.?d\b|\bdaily\b": "every day",
    r"\b(hour|week|month)ly\b": "every $1",
    rf"\bfor {_NUMBER_PATTERN} (?:day|week|month)s?\b": "",
}

_TIMES_OF_DAY = (
    "morning|breakfast",
    "noon|midday|lunch",
    "afternoon",
    "evening|dinner",
    "night|bedtime",
)
_WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
_CLOCK_TIME_PATTERN = r"\b\d\d?(?::\d\d(?: ?[ap]m)?| ?[ap]m)\b"
_AS_NEEDED_PATTERN = r"\b(?:as|when|if) (?:needed|required|necessary)\b|\bp\.?r\.?n\b"
_VARIABLE_DOSE_PATTERN = r"\btaper|\btitrat|\bthen\b"

_UPPER_LIMIT_PATTERN = r"\b(?:at most|up to|no more than|max\w*\.?(?: of)?)"
_PERIOD_PATTERN = f"({'|'.join(_HOURS_PER_PERIOD)})s?"
_PER_PERIOD_PATTERN = (
    f"(?:an?|per|every|each|in) (?:({_NUMBER_PATTERN}) )?{_PERIOD_PATTERN}"
)

# Rate patterns, matched and removed from the text in this order. Each has three capture groups: the count
# (default 1), the number of periods (default 1) and the period unit.
_RATE_PATTERNS = {
    "dose_limit": f"{_UPPER_LIMIT_PATTERN} ({_NUMBER_PATTERN})(?: times| doses?)? {_PER_PERIOD_PATTERN}",
    "piece_limit": f"{_UPPER_LIMIT_PATTERN} ({_NUMBER_PATTERN}) {_DOSAGE_FORM_PATTERN} {_PER_PERIOD_PATTERN}",
    "stated_times": rf"\b({_NUMBER_PATTERN}) times {_PER_PERIOD_PATTERN}",
    "shortest_intervals": rf"\b()every ({_NUMBER_PATTERN}) ?(?:-|to|or) ?{_NUMBER_PATTERN} {_PERIOD_PATTERN}",
    "intervals": rf"\b()(?:an?|per|every|each) (?:({_NUMBER_PATTERN}) )?{_PERIOD_PATTERN}",
}
_MATCH_PLACEHOLDER = " @ "

# '1-0-2' notation lists the units for morning, noon and evening, with an optional fourth number for night.
_DOSE_SLOTS_PATTERN = r"(?<![\d.-])(\d(?:\.\d+)?(?:- ?\d(?:\.\d+)?){2,3})(?![\d-])"

# A number is a quantity when followed by a dosage form, a time or a rate.
_QUANTITY_PATTERN = rf"(?<![\d./:-])({_NUMBER_PATTERN}) *+(?:{_DOSAGE_FORM_PATTERN}|(?=@|(?:at|in|on|with|every|each)\b))"
_UNPARSED_NUMBER_PATTERN = r"\p{N}|\b(?:(?:thir|for|fif|six|seven|eigh|nine)ty|hundred|dozen|thirds?|quarters|second|alternate)\b"


def _normalize_instruction(instruction: Column) -> Column:
    text = F.regexp_replace(F.lower(instruction), r"(?U)\s+", " ")
    for pattern, replacement in _TEXT_REPLACEMENTS.items():
        text = F.regexp_replace(text, pattern, replacement)
    return F.trim(text)


def _extract_daily_rate(pattern: str) -> Column:
    """Extract a daily rate from the `rest` column using one of `_RATE_PATTERNS`, or null if there is no match."""
    count, num_periods = (
        F.coalesce(
            F.regexp_extract("rest", pattern, group).try_cast("double"), F.lit(1.0)
        )
        for group in (1, 2)
    )
    period_unit = F.regexp_extract("rest", pattern, 3)
    period_hours = F.coalesce(
        *(
            F.when(period_unit == unit, hours)
            for unit, hours in _HOURS_PER_PERIOD.items()
        )
    )
    return F.try_divide(24 * count, num_periods * period_hours)


def _count_matching_patterns(text: Column, patterns: tuple[str, ...]) -> Column:
    return sum(text.rlike(rf"\b(?:{pattern})s?\b").cast("int") for pattern in patterns)


def _count_dose_times(text: Column) -> Column:
    """Return the number of clock times or named times of day in the text, whichever is greater."""
    return F.greatest(
        F.regexp_count(text, F.lit(_CLOCK_TIME_PATTERN)),
        _count_matching_patterns(text, _TIMES_OF_DAY),
    )


def _extract_dosage_features(instructions_df: DataFrame) -> DataFrame:
    """Add a feature column per dosage notation, replacing rate and slot matches in `rest` with a placeholder."""
    df = instructions_df.withColumn(
        "text", _normalize_instruction(F.col("frequency"))
    ).withColumn("rest", F.col("text"))
    slots = F.split(
        null_if_empty(F.regexp_extract("rest", _DOSE_SLOTS_PATTERN, 1)), "-"
    ).cast("array<double>")
    for name, pattern in {**_RATE_PATTERNS, "slots": _DOSE_SLOTS_PATTERN}.items():
        feature = slots if name == "slots" else _extract_daily_rate(pattern)
        df = df.withColumns(
            {
                name: feature,
                "rest": F.regexp_replace("rest", pattern, _MATCH_PLACEHOLDER),
            }
        )
    return df.withColumns(
        {
            "moments": _count_dose_times(F.col("rest")),
            "weekdays": F.nullifzero(
                _count_matching_patterns(F.col("rest"), _WEEKDAYS)
            ),
            "quantities": F.regexp_extract_all("rest", F.lit(_QUANTITY_PATTERN)).cast(
                "array<double>"
            ),
            "moments_after": F.transform(
                F.split("rest", _QUANTITY_PATTERN), _count_dose_times
            ),
            "has_stray_number": F.regexp_replace(
                "rest", f"{_CLOCK_TIME_PATTERN}|{_QUANTITY_PATTERN}", ""
            ).rlike(_UNPARSED_NUMBER_PATTERN),
        }
    )


def _sum_array(array_col: Column | str) -> Column:
    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x)


def _units_per_dose() -> Column:
    """Compute the mean units per dose. If there are multiple quantities, each must be followed by its own dose times."""
    quantity_count = F.size("quantities")
    doses_per_quantity = F.slice("moments_after", 2, quantity_count)
    all_quantities_have_times = (F.array_min(doses_per_quantity) > 0) & (
        _sum_array(doses_per_quantity) == F.col("moments")
    )
    weighted_mean = F.try_divide(
        _sum_array(
            F.zip_with(
                "quantities", doses_per_quantity, lambda units, doses: units * doses
            )
        ),
        "moments",
    )
    slot_mean = F.try_divide(
        _sum_array("slots"), F.array_size(F.array_remove("slots", 0.0))
    )
    return (
        F.when(F.col("slots").isNotNull(), F.when(quantity_count == 0, slot_mean))
        .when(quantity_count <= 1, F.coalesce(F.get("quantities", 0), F.lit(1.0)))
        .when(all_quantities_have_times & F.col("weekdays").isNull(), weighted_mean)
    )


def _scheduled_doses_per_day() -> Column:
    """Compute average daily doses as doses per dosing day multiplied by the fraction of days with a dose."""
    weekday_fraction = F.col("weekdays") * F.least("intervals", F.lit(1 / 7))
    dosing_day_fraction = F.coalesce(
        weekday_fraction, F.when(F.col("intervals") <= 1, F.col("intervals"))
    )
    doses_per_dosing_day = F.coalesce(
        F.array_size(F.array_remove("slots", 0.0)),
        "stated_times",
        F.when(F.col("intervals") > 1, F.col("intervals")),
        F.nullifzero("moments"),
    )
    less_than_daily_rate = F.when(F.col("stated_times") < 1, F.col("stated_times"))
    return F.coalesce(
        less_than_daily_rate,
        doses_per_dosing_day * dosing_day_fraction,
        doses_per_dosing_day,
        dosing_day_fraction,
    )


def parse_instructions(instructions_df: DataFrame) -> DataFrame:
    """Parse the instruction in `frequency` and add `schedule`, `doses_per_day` and `units_per_dose`.

    `schedule` is 'regular', 'as_needed' (the numeric columns reflect the stated upper limit, if any),
    'changing' for a taper, 'unrecognized' or 'missing'. The numeric columns are null for the last three.
    A dose defaults to one unit only if no quantity is given: a range or any unparsed number is 'unrecognized'.
    """
    text = F.col("text")
    units = F.col("units")
    doses = F.col("doses")
    max_daily_doses = F.least(
        "dose_limit", F.try_divide("piece_limit", units), "shortest_intervals"
    )
    schedule = (
        F.when(
            ~F.coalesce(F.col("frequency").rlike(r"(?U)\S"), F.lit(False)), "missing"
        )
        .when(text.rlike(_VARIABLE_DOSE_PATTERN), "changing")
        .when(F.col("has_stray_number") | units.isNull(), "unrecognized")
        .when(text.rlike(_AS_NEEDED_PATTERN), "as_needed")
        .when(
            F.col("scheduled").isNotNull() & F.col("shortest_intervals").isNull(),
            "regular",
        )
        .otherwise("unrecognized")
    )
    has_dose_rate = F.col("schedule").isin("regular", "as_needed") & doses.isNotNull()
    return (
        _extract_dosage_features(instructions_df)
        .withColumns(
            {"units": _units_per_dose(), "scheduled": _scheduled_doses_per_day()}
        )
        .withColumns(
            {"schedule": schedule, "doses": F.least("scheduled", max_daily_doses)}
        )
        .withColumns(
            {
                "doses_per_day": F.when(has_dose_rate, doses),
                "units_per_dose": F.when(has_dose_rate, units),
            }
        )
        .select(*instructions_df.columns, "schedule", "doses_per_day", "units_per_dose")
    )


def compute_daily_amounts(prescriptions_df: DataFrame) -> DataFrame:
    """Add the parsed `frequency` columns to every row, plus `daily_amount` in its dose unit where known.

    `dose_value` is treated as the strength of one unit. Instructions have low cardinality, so each
    distinct value is parsed once and joined back.
    """
    instruction_lookup = LookupTable(
        parse_instructions(prescriptions_df.select("frequency").distinct()),
        ["frequency"],
    )
    daily_amount = (
        F.col("dose_value") * F.col("units_per_dose") * F.col("doses_per_day")
    )
    return instruction_lookup.join(prescriptions_df).withColumn(
        "daily_amount", daily_amount
    )


def find_implausible_doses(
    medications_df: DataFrame, factor: float = 10, min_prescriptions: int = 5
) -> DataFrame:
    """Return doses at least `factor` times above or below the median for their medication and unit.

    Prescriptions with an empty name are excluded because they mix unrelated drugs and have no meaningful median.
    """
    group_keys = ["medication_name", "dose_unit"]
    prescriptions_df = medications_df.select(*_PRESCRIPTION_COLUMNS).filter(
        F.col("medication_name") != ""
    )
    dose_stats_df = compute_summary_stats(
        prescriptions_df, group_keys, "dose_value"
    ).filter(F.col("value_count") >= min_prescriptions)
    median_lookup = LookupTable(
        dose_stats_df.filter(F.col("median") > 0).select(
            *group_keys, F.col("median").alias("median_dose")
        ),
        group_keys,
    )
    dose_ratios_df = median_lookup.join(prescriptions_df).withColumn(
        "times_median", F.col("dose_value") / F.col("median_dose")
    )
    return dose_ratios_df.filter(
        (F.col("times_median") >= factor) | (F.col("times_median") <= 1 / factor)
    )


def parse_dosage_instructions(spark: SparkSession, folder: str) -> DataFrame:
    """Derive doses per day and the daily amount from each prescription's free-text instruction."""
    return compute_daily_amounts(
        read_table(spark, folder, "medications").select(
            *_PRESCRIPTION_COLUMNS, "frequency"
        )
    )


def implausible_doses(spark: SparkSession, folder: str) -> DataFrame:
    """Return dose outliers for each medication, such as milligrams entered as micrograms."""
    return find_implausible_doses(read_table(spark, folder, "medications"))
