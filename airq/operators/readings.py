"""Typing, validation and classification of raw readings.

A raw reading is clean when its pollutant is exactly one of the tracked ones
and its number is positive.  It is a reject ("incoherent") when its number is
zero or below and its pollutant is untracked and not null.  Most invalid
readings fall in neither group; `complement` lists every non-clean reading
with a reason, so clean plus complement equals the input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq import functions as AF
from airq.schemas import CLEAN_COLUMNS, READING_FILE_COLUMNS
from airq.settings import TRACKED_POLLUTANTS

REPEAT_BITS = 26


def typed(raw: DataFrame) -> DataFrame:
    """Every raw reading with instants, wall clocks, numbers and calendar parts typed."""
    return raw.select(
        "location",
        "city",
        "country",
        AF.utc_instant("utc").alias("utc_ts"),
        F.col("local").alias("local_time"),
        AF.wall_clock("local").alias("local_wall"),
        "parameter",
        AF.number("value").alias("value"),
        "unit",
        "latitude",
        "longitude",
        AF.attribution("attribution").alias("attribution"),
        "source_file",
    ).select(
        "*",
        F.year("local_wall").alias("year"),
        F.month("local_wall").alias("month"),
        F.dayofmonth("local_wall").alias("day"),
        F.hour("local_wall").alias("hour"),
    )


def _stored_form(raw: DataFrame, keep=()) -> DataFrame:
    """Map raw columns to the clean-table layout (plus columns in `keep`).

    The wall clock is parsed once in its own projection and the calendar parts
    are taken from it, so the parse is not repeated for each part.
    """
    parsed = raw.select(
        *keep,
        "city",
        F.col("country").alias("alpha_2_code"),
        F.col("local").alias("local_time"),
        "parameter",
        "unit",
        "latitude",
        "longitude",
        AF.attribution("attribution").alias("attribution"),
        AF.number("value").alias("value"),
        AF.wall_clock("local").alias("_wall"),
    )
    return parsed.select(
        *keep,
        *CLEAN_COLUMNS[:9],
        F.year("_wall").alias("year"),
        F.month("_wall").alias("month"),
        F.dayofmonth("_wall").alias("day"),
    )


def clean(raw: DataFrame, tracked=TRACKED_POLLUTANTS, keep=()) -> DataFrame:
    """Typed, dated, positive readings of the tracked pollutants.

    `keep` names raw columns (such as `location` or `source_file`) carried in
    front of the clean columns for jobs that need them.
    """
    rows = raw.filter(AF.is_clean("parameter", AF.number("value"), tracked))
    return _stored_form(rows, keep)


def marked(raw: DataFrame, tracked=TRACKED_POLLUTANTS, keep=()) -> DataFrame:
    """Every reading in the clean-table layout, with `is_clean` to tell the clean ones."""
    found = F.coalesce(AF.is_clean("parameter", AF.number("value"), tracked), F.lit(False))
    return _stored_form(raw.withColumn("is_clean", found), keep=(*keep, "is_clean"))


def incoherent(raw: DataFrame, tracked=TRACKED_POLLUTANTS, keep=()) -> DataFrame:
    """Readings with a number at or below zero for an untracked pollutant."""
    rows = raw.filter(AF.is_incoherent("parameter", AF.number("value"), tracked))
    return _stored_form(rows, keep)


def classified(raw: DataFrame, tracked=TRACKED_POLLUTANTS) -> DataFrame:
    """Clean and rejected readings in the clean-table layout with `outcome`
    (`clean` or `reject`); readings in neither group are left out.  One pass
    over the raw rows serves both tables."""
    v = AF.number("value")
    outcome = F.when(AF.is_clean("parameter", v, tracked), F.lit("clean")).when(
        AF.is_incoherent("parameter", v, tracked), F.lit("reject")
    )
    rows = raw.withColumn("outcome", outcome).filter(F.col("outcome").isNotNull())
    return _stored_form(rows, keep=("outcome",))


def complement(raw: DataFrame, tracked=TRACKED_POLLUTANTS) -> DataFrame:
    """Every reading that is not clean, with `reject_reason`.

    The first matching reason wins: `untracked_parameter`, `missing_value`,
    `non_positive`.
    """
    v = AF.number("value")
    tracked_param = AF.is_tracked("parameter", tracked)
    rows = raw.filter(~F.coalesce(AF.is_clean("parameter", v, tracked), F.lit(False)))
    reason = (
        F.when(~F.coalesce(tracked_param, F.lit(False)), F.lit("untracked_parameter"))
        .when(v.isNull(), F.lit("missing_value"))
        .otherwise(F.lit("non_positive"))
    )
    return _stored_form(rows.withColumn("_reason", reason), keep=("_reason",)).select(
        *CLEAN_COLUMNS, F.col("_reason").alias("reject_reason")
    )


# Named checks of a raw reading, in the order they are listed.
VALIDATION_CHECKS = (
    "value_not_number",
    "value_missing",
    "utc_unparseable",
    "local_unparseable",
    "attribution_invalid",
)


def failed_checks(raw: DataFrame) -> DataFrame:
    """Raw readings failing at least one declared-type check, with the failed checks."""
    v = F.col("value")
    conditions = {
        "value_not_number": v.isNotNull() & AF.number(v).isNull(),
        "value_missing": v.isNull(),
        "utc_unparseable": AF.utc_instant("utc").isNull(),
        "local_unparseable": AF.wall_clock("local").isNull(),
        "attribution_invalid": F.col("attribution").isNotNull() & AF.attribution("attribution").isNull(),
    }
    checks = F.array_compact(F.array(*[F.when(conditions[n], F.lit(n)) for n in VALIDATION_CHECKS]))
    return (
        raw.select("location", "utc", "local", "parameter", "value", "source_file", checks.alias("failed_checks"))
        .filter(F.size("failed_checks") > 0)
    )


def value_choice(raw: DataFrame) -> DataFrame:
    """The value column resolved into {double, string}: the number, else the raw text."""
    d = AF.number("value")
    choice = F.struct(d.alias("double"), F.when(d.isNull(), F.col("value")).alias("string"))
    return raw.select("location", "utc", "parameter", "value", "unit", choice.alias("value_choice"))


def drop_null_columns(df: DataFrame, keep=()) -> DataFrame:
    """Remove the columns that are null in every row; rows are never removed.

    Needs one aggregation pass, so it applies to batch input only.
    """
    candidates = [c for c in df.columns if c not in keep]
    if not candidates:
        return df
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in candidates]).first().asDict()
    empty = [c for c, n in counts.items() if n == 0]
    return df.drop(*empty)


def null_only_columns(clean_rows: DataFrame, group: str = "source_file", columns=CLEAN_COLUMNS) -> DataFrame:
    """Per group, the columns that are null in every row of the group."""
    counts = clean_rows.groupBy(group).agg(*[F.count(F.col(c)).alias(c) for c in columns])
    empty = F.array_compact(F.array(*[F.when(F.col(c) == 0, F.lit(c)) for c in columns]))
    return counts.select(group, F.explode(empty).alias("column_name"))


def first_copies(raw: DataFrame, line_columns=READING_FILE_COLUMNS) -> DataFrame:
    """One row per distinct line, keeping the earliest-arriving copy.

    A tie on arrival keeps the smallest file name.  The choice is a `min` over
    (arrived_at, source_file), which aggregates partially before the shuffle,
    so a line repeated in many files never gathers in one task.
    """
    first = F.min(F.struct("arrived_at", "source_file")).alias("_first")
    return (
        raw.groupBy(*line_columns)
        .agg(first)
        .select(*line_columns, "_first.source_file", "_first.arrived_at")
    )


def _with_repeats_marked(raw: DataFrame, line_columns) -> DataFrame:
    """`raw` with `_repeats`: false for lines that occur once, true for all others and a few of those.

    Only hashes of the lines are shuffled.  The hashes that repeat set bits in a table of
    at most 2**REPEAT_BITS / 64 rows, which every task gets, whatever their number.
    """
    place = F.shiftrightunsigned(F.xxhash64(*line_columns), 64 - REPEAT_BITS)
    bit = F.expr("shiftleft(1L, cast(_place & 63 as int))")
    repeated = raw.groupBy(F.xxhash64(*line_columns).alias("_line")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    places = repeated.select(F.shiftrightunsigned("_line", 64 - REPEAT_BITS).alias("_place"))
    words = places.groupBy(F.shiftright("_place", 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return (
        raw.withColumn("_place", place)
        .join(F.broadcast(words), F.shiftright("_place", 6) == F.col("_word"), "left")
        .withColumn("_repeats", F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False)))
    )


def deduplicate_lines(raw: DataFrame, line_columns=READING_FILE_COLUMNS) -> DataFrame:
    """One row per distinct line, its `first_copies`; lines that occur once are passed on as they are."""
    marked = _with_repeats_marked(raw, line_columns)
    once = marked.where("not _repeats").select(*line_columns, "source_file", "arrived_at")
    return once.unionByName(first_copies(marked.where("_repeats"), line_columns))


def duplicate_lines(raw: DataFrame, line_columns=READING_FILE_COLUMNS) -> DataFrame:
    """Lines that occur more than once, with copies and distinct files.

    Lines that occur once are left out before whole lines are compared.
    """
    return (
        _with_repeats_marked(raw, line_columns).where("_repeats").groupBy(*line_columns)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files"))
        .filter(F.col("copies") >= 2)
    )


def unit_spelling_profile(raw: DataFrame) -> DataFrame:
    """Rows per exact (parameter, unit) spelling, with numeric and positive rows."""
    v = AF.number("value")
    return raw.groupBy("parameter", "unit").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(v).alias("numeric_rows"),
        F.count(F.when(v > 0, True)).alias("positive_rows"),
    )


def value_parse_failures(raw: DataFrame) -> DataFrame:
    """Per file: rows, missing values and values that are not numbers."""
    v = F.col("value")
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(v.isNull(), True)).alias("null_values"),
        F.count(F.when(v.isNotNull() & AF.number(v).isNull(), True)).alias("bad_values"),
    )


def file_arrival_summary(raw: DataFrame, tracked=TRACKED_POLLUTANTS) -> DataFrame:
    """Per file: arrival, rows by outcome, and the span of reading instants."""
    v = AF.number("value")
    ts = AF.utc_instant("utc")
    return raw.groupBy("source_file").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(AF.is_clean("parameter", v, tracked), True)).alias("clean_rows"),
        F.count(F.when(AF.is_incoherent("parameter", v, tracked), True)).alias("incoherent_rows"),
        F.min(ts).alias("first_reading"),
        F.max(ts).alias("last_reading"),
    )


def late_readings(raw: DataFrame, min_days: int = 2) -> DataFrame:
    """Readings whose arrival folder is `min_days` or more after their UTC date."""
    reading_date = AF.utc_date(AF.utc_instant("utc"))
    folder = AF.folder_date("source_file")
    lateness = F.datediff(folder, reading_date)
    return raw.select(
        "location",
        "parameter",
        "utc",
        "source_file",
        folder.alias("folder_date"),
        lateness.cast("int").alias("lateness_days"),
    ).filter(F.col("lateness_days") >= min_days)


def delivered_between(raw: DataFrame, first, last) -> DataFrame:
    """Readings from the dated landing folders `first` to `last` (dates, both included).

    File names sort by folder date, so the range of names reaches the scan and
    skips the row groups of other folders.
    """
    name = F.col("source_file")
    return raw.where(
        (name >= f"ingest/readings/{first:%Y/%m/%d}/")
        & (name < f"ingest/readings/{last:%Y/%m/%d}0")
        & AF.folder_date(name).between(F.lit(first), F.lit(last))
    )


def reprocessing_plan(raw: DataFrame) -> DataFrame:
    """Per arrival day, the local dates that its rows touch and the files to read for each.

    `rows` are the file's rows of that date received up to the arrival day.
    Readings are counted per date, file and arrival day before anything is joined.
    """
    counts = raw.groupBy(
        F.to_date(AF.wall_clock("local")).alias("local_date"), "source_file", AF.utc_date("arrived_at").alias("received")
    ).agg(F.count(F.lit(1)).alias("_rows"))
    touched = counts.select(F.col("received").alias("arrival_day"), F.col("local_date").alias("_touched")).distinct()
    return (
        counts.join(touched, F.col("local_date").eqNullSafe(F.col("_touched")) & (F.col("received") <= F.col("arrival_day")))
        .groupBy("arrival_day", "local_date", "source_file")
        .agg(F.sum("_rows").alias("rows"))
    )
