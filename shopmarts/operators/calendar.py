"""The day calendar and its period labels (week, month, quarter, year)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.functions import dates
from shopmarts.operators.lookups import is_small

LABELS = ["week_from_to", "yearweek", "yearmonth", "yearquarter", "month_year", "year"]
CALENDAR_COLUMNS = ["date", *LABELS, "days_in_month"]


def with_calendar_labels(days: DataFrame, date_col: str = "date") -> DataFrame:
    """Add the calendar labels of ``date_col`` computed from the date alone."""
    d = F.col(date_col)
    return days.select(
        d.alias("date"),
        dates.week_from_to(d).alias("week_from_to"),
        dates.yearweek(d).alias("yearweek"),
        dates.yearmonth(d).alias("yearmonth"),
        dates.yearquarter(d).alias("yearquarter"),
        dates.month_year(d).alias("month_year"),
        dates.year_label(d).alias("year"),
        dates.days_in_month(d).alias("days_in_month"),
    )


def build_calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with all period labels.

    The day sequence is generated by ``spark.range`` so it is split across
    tasks; the span is bounded by the caller (a few thousand days).
    """
    n_days = (end - start).days + 1
    days = spark.range(0, max(n_days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    return with_calendar_labels(days)


def calendar_from_span(spark: SparkSession, span_source: DataFrame, date_col: str = "date") -> DataFrame:
    """Calendar covering the earliest to the latest date found in ``span_source``."""
    row = span_source.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).first()
    if row is None or row["lo"] is None:
        return build_calendar(spark, dt.date(2000, 1, 1), dt.date(1999, 12, 31))
    return build_calendar(spark, row["lo"], row["hi"])


def with_date_parts(df: DataFrame, calendar: DataFrame, dates: str | Mapping[str, str],
                    labels: list[str] | None = None) -> DataFrame:
    """Add calendar labels for one or several date columns (NULL when absent).

    ``dates`` is a column, whose labels keep their names, or maps columns to the prefixes of their
    labels. The calendar's size is checked once for all.
    """
    labels, dates = LABELS if labels is None else labels, {dates: ""} if isinstance(dates, str) else dates
    small = is_small(calendar)
    for column, prefix in dates.items():
        dim = calendar.select(F.col("date").alias("__cal_date"), *[F.col(c).alias(f"{prefix}{c}") for c in labels])
        df = df.join(F.broadcast(dim) if small else dim, F.col(column) == F.col("__cal_date"), "left").drop("__cal_date")
    return df
