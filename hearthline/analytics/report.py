"""Build the climate report: six analytics per home, rendered as a DataFrame of text lines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.analytics.drying import tail_contrast
from hearthline.analytics.monthly import (
    CORRELATION_DECIMALS,
    SUMMARY_DECIMALS,
    compute_daily_totals,
    compute_monthly_metrics,
)
from hearthline.analytics.peaks import get_top_peak_days
from hearthline.functions import numbers, stats
from hearthline.sources import files, tables
from hearthline.sources.scratch import materialize, new_workspace

LINE_KEY = ("home_id", "section_no", "line_no")
VALUE_COLUMNS = ("value_1", "value_2", "value_3", "value_4", "value_5")


@dataclass(frozen=True)
class Section:
    """Title and line format of a report section.

    ``template`` is a Java format string that takes the period followed by each value as a string.
    ``places`` holds the number of decimal places for each value, or None for full precision.
    """

    title: str
    template: str
    places: tuple[int | None, ...]


HEADER_TEMPLATE = "Climate report for home %s, generated %s"
NULL_PLACEHOLDER = "n/a"
SECTIONS = (
    Section(
        "1. Living room and office, month by month",
        "   Month %s: living room %s °C, office %s °C; humidity %s %% and %s %%; CO2 %s",
        tuple(SUMMARY_DECIMALS.values()),
    ),
    Section(
        "2. Ventilation: how living-room air and humidity move together",
        "   Month %s: correlation %s",
        (CORRELATION_DECIMALS,),
    ),
    Section(
        "3. Insulation: living room minus outdoors at night",
        "   Month %s: difference %s °C",
        (2,),
    ),
    Section(
        "4. Extreme heat in the office",
        "   Month %s: %s hours",
        (2,),
    ),
    Section(
        "5. Drying by computers: office minus living-room humidity",
        "   %2$s points while the office is coolest, %3$s points while it is hottest",
        (2, 2),
    ),
    Section(
        "6. Likely gatherings: the days with the stalest living-room air",
        "   Day %s: CO2 peaked at %s with a mean temperature of %s °C",
        (None, 2),
    ),
)
_TAIL_SECTION = 5


def _build_result_struct(
    section_no: int, position: Column, period: Column, *value_cols: str
) -> Column:
    padded_values = [
        *map(F.col, value_cols),
        *[F.lit(None)] * (len(VALUE_COLUMNS) - len(value_cols)),
    ]
    return F.struct(
        F.lit(section_no).cast("bigint").alias("section_no"),
        position.cast("bigint").alias("position"),
        period.cast("string").alias("period"),
        *(
            value.cast("double").alias(name)
            for name, value in zip(VALUE_COLUMNS, padded_values)
        ),
    )


def compute_report_values(readings: DataFrame) -> DataFrame:
    """Compute the rows of all six sections, each with a line key, ``period`` and up to five values.

    The readings are scanned twice: once for the daily totals and once for the tail averages.
    """
    daily_totals = materialize(compute_daily_totals(readings))
    avg_temperature = stats.rounded_ratio(
        F.col("temperature_salon_sum"), F.col("temperature_salon_count")
    )
    peak_days = get_top_peak_days(
        daily_totals.withColumn("avg_temperature", avg_temperature), ["home_id"]
    )
    month = F.col("month_no")
    monthly_structs = F.array(
        _build_result_struct(
            1, month, month, *(f"avg_{name}" for name in SUMMARY_DECIMALS)
        ),
        _build_result_struct(2, month, month, "correlation"),
        F.when(
            F.col("night_readings") > 0,
            _build_result_struct(3, month, month, "avg_night_difference"),
        ),
        F.when(
            F.col("hours_above") > 0,
            _build_result_struct(4, month, month, "hours_above"),
        ),
    )
    tail_struct = _build_result_struct(
        _TAIL_SECTION, F.lit(1), F.lit(None), "low_tail_avg", "high_tail_avg"
    )
    peak_struct = _build_result_struct(
        6, F.col("peak_rank"), F.col("reading_date"), "peak", "avg_temperature"
    )
    results = (
        compute_monthly_metrics(daily_totals, readings)
        .select("home_id", F.explode(monthly_structs).alias("result"))
        .where("result IS NOT NULL")
        .union(tail_contrast(readings).select("home_id", tail_struct))
        .union(peak_days.select("home_id", peak_struct))
        .select("home_id", "result.*")
    )
    line_no = F.row_number().over(
        Window.partitionBy("home_id", "section_no").orderBy("position")
    )
    numbered_results = results.withColumn("line_no", line_no.cast("bigint"))
    return numbered_results.select(*LINE_KEY, "period", *VALUE_COLUMNS)


def run_stamp(run_time: datetime | None = None) -> Column:
    """Return ``run_time`` (default: now) as a string literal with minute precision."""
    return F.lit((run_time or datetime.now()).strftime("%Y-%m-%d %H:%M"))


def format_section_line(
    section: Section, period: Column | str, value_cols: Sequence[str] = VALUE_COLUMNS
) -> Column:
    """Render the section's template with the period and the given value columns."""
    formatted_values = []
    for name, places in zip(value_cols, section.places):
        formatted_number = (
            numbers.format_shortest_number(name)
            if places is None
            else F.format_string(f"%.{places}f", name)
        )
        formatted_values.append(
            F.when(F.col(name).isNull(), NULL_PLACEHOLDER).otherwise(formatted_number)
        )
    return F.format_string(section.template, period, *formatted_values)


def build_report_lines(
    report_values: DataFrame,
    run_time: datetime | None = None,
    sections: Sequence[Section] = SECTIONS,
) -> DataFrame:
    """Render :func:`compute_report_values` rows as text, adding a header and section titles per home.

    The header and titles have ``line_no`` 0, and the header also has ``section_no`` 0.
    """
    line_text = F.coalesce(
        *(
            F.when(
                F.col("section_no") == section_no,
                format_section_line(section, "period"),
            )
            for section_no, section in enumerate(sections, start=1)
        )
    )
    header = F.format_string(HEADER_TEMPLATE, "home_id", run_stamp(run_time))
    titles = F.array(header, *(F.lit(section.title) for section in sections))
    # Derive the headings from the tail section because it has exactly one row per home.
    headings = report_values.where(F.col("section_no") == _TAIL_SECTION).select(
        "home_id",
        F.posexplode(titles).alias("section_no", "line"),
        F.lit(0).alias("line_no"),
    )
    return report_values.withColumn("line", line_text).unionByName(
        headings, allowMissingColumns=True
    )


def write_report(
    readings: DataFrame,
    output_path: str,
    run_time: datetime | None = None,
    sections: Sequence[Section] = SECTIONS,
) -> DataFrame:
    """Overwrite the UTF-8 text report and return its lines.

    Reading the part files in filename order yields lines sorted by home, section and line number.
    """
    lines = build_report_lines(
        materialize(compute_report_values(readings)), run_time, sections
    )
    files.get_overwrite_writer(
        lines.orderBy(*LINE_KEY).select("line"), output_path
    ).text(output_path)
    return lines


def query_report_lines(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Write every home's report from the warehouse table, and return its lines and values."""
    readings = tables.READINGS.read(spark, data_dir)
    return write_report(readings, new_workspace(spark, "report"), run_time)
