"""Scrape times: parsing, localisation to Cairo, date and time keys and calendar columns.

All arithmetic uses TIMESTAMP_NTZ values and explicit offsets, so results do
not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.text import strip_ws
from pricelake.schemas import LOCAL_ZONE

DEFAULT_AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0)

# ISO-8601 date-time: date, optional time (minutes, seconds, fraction), optional Z or offset.
_ISO = (r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,9})?)?)?"
        r"\s*(Z|z|[+-]\d{2}(?::?\d{2})?)?$")
# The same for a replacement that reads all parts at once; other text has empty parts.
_ISO_OR_OTHER = f"(?s){_ISO}.*|^.*"


def as_of_literal(as_of: dt.datetime | str | None) -> Column:
    """The reference instant, as a UTC wall-clock TIMESTAMP_NTZ literal."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_id_of(local: Column) -> Column:
    return (F.year(local) * 10000 + F.month(local) * 100 + F.dayofmonth(local)).cast("bigint")


def time_id_of(local: Column) -> Column:
    return (F.hour(local) * 10000 + F.minute(local) * 100 + F.second(local)).cast("int")


def limit_dates(df: DataFrame, as_of=None, zone: str = LOCAL_ZONE) -> DataFrame:
    """Every date and time column of the table, with values outside the years 1 to 9999 as ``as_of``.

    Such values can't be stored in most warehouses.  Wall-clock columns get ``as_of`` in the local zone."""
    utc = as_of_literal(as_of)
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    instant = F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), utc))
    instead = {"date": local.cast("date"), "timestamp_ntz": local, "timestamp": instant}
    kinds = {f.name: f.dataType.simpleString() for f in df.schema}
    return df.withColumns({name: F.when(F.year(F.col(f"`{name}`")).between(1, 9999) | F.col(f"`{name}`").isNull(), F.col(f"`{name}`"))
                           .otherwise(instead[kind]) for name, kind in kinds.items() if kind in instead})


def add_local_time(df: DataFrame, text_col: str = "scraping_time", as_of=None,
                   out: str = "local_time", zone: str = LOCAL_ZONE, known: str | None = None) -> DataFrame:
    """Add the local wall-clock scrape time; null, unparsable or future times become ``as_of``.

    Text without an offset is local wall-clock time, or UTC in rows whose ``time_is_utc`` (from the
    seller's profile) is true.  A wall-clock time that a clock change skips moves forward by the
    gap; of a repeated one the first occurrence counts.  ``known`` names a column that tells whether the
    text gave the time.  Parsing is staged in projections.
    """
    is_utc = F.col("time_is_utc") if "time_is_utc" in df.columns else F.lit(False)
    df = df.withColumn("_ts", F.split(F.regexp_replace(strip_ws(text_col), _ISO_OR_OTHER, "$1|$2|$3|$4"), r"\|"))
    date, clock, seconds, offset = (F.col("_ts")[i] for i in range(4))
    text = F.concat_ws(" ", date, F.concat(F.when(clock == "", "00:00").otherwise(clock),
                                                 F.when(seconds == "", ":00").otherwise(seconds)))
    digits = F.rpad(F.regexp_replace(offset, r"[^0-9]", ""), 4, "0")
    minutes = F.substring(digits, 1, 2).cast("int") * 60 + F.substring(digits, 3, 2).cast("int")
    df = df.withColumns({
        "_ts_wall": F.when(date != "", text.try_cast("timestamp_ntz")),
        "_ts_minutes": F.when(offset != "", F.when(offset.startswith("-"), -minutes).otherwise(minutes)),
    })
    wall, limit = F.col("_ts_wall"), as_of_literal(as_of)
    df = df.withColumn("_ts_utc", F.when(offset != "", wall - F.make_dt_interval(mins=F.col("_ts_minutes")))
                       .when(is_utc, wall).otherwise(F.convert_timezone(F.lit(zone), F.lit("UTC"), wall)))
    given = F.coalesce(F.col("_ts_utc") <= limit, F.lit(False))
    if known:
        df = df.withColumn(known, given)
    utc = F.when(given, F.col("_ts_utc")).otherwise(limit)
    return (df.withColumn(out, F.convert_timezone(F.lit("UTC"), F.lit(zone), utc))
            .drop("_ts", "_ts_wall", "_ts_minutes", "_ts_utc"))


def add_time_keys(df: DataFrame, text_col: str = "scraping_time", as_of=None) -> DataFrame:
    df = add_local_time(df, text_col, as_of)
    return df.withColumns({"date_id": date_id_of(F.col("local_time")),
                           "time_id": time_id_of(F.col("local_time"))})


def local_micros(local: Column) -> Column:
    """Microseconds of a TIMESTAMP_NTZ since 1970-01-01 00:00, for ordering."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), local)


# ---------------------------------------------------------------- calendar and clock

MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def date_columns_sql(d: str) -> dict:
    """SQL of the 28 calendar columns of date column ``d`` except the holiday pair.

    The week runs Monday (1) to Sunday (7); the weekend is Friday and
    Saturday and the work week Sunday to Thursday.  Seasons: Dec-Feb winter,
    Mar-May spring, Jun-Aug summer, Sep-Nov autumn.
    """
    d = f"`{d}`"
    dow = f"(weekday({d}) + 1)"
    months = ", ".join(f"'{m}'" for m in MONTH_NAMES)
    days = ", ".join(f"'{n}'" for n in DAY_NAMES)
    return {
        "date_id": f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS BIGINT)",
        "date": d,
        "day": f"day({d})",
        "year": f"year({d})",
        "month": f"month({d})",
        "quarter": f"quarter({d})",
        "month_name": f"element_at(array({months}), month({d}))",
        "day_name": f"element_at(array({days}), {dow})",
        "day_of_week": dow,
        "day_of_year": f"dayofyear({d})",
        "week_of_year": f"weekofyear({d})",
        "is_weekend": f"{dow} IN (5, 6)",
        "is_workday": f"{dow} IN (7, 1, 2, 3, 4)",
        "is_leap_year": f"(year({d}) % 4 = 0 AND (year({d}) % 100 <> 0 OR year({d}) % 400 = 0))",
        "is_month_start": f"day({d}) = 1",
        "is_month_end": f"{d} = last_day({d})",
        "is_quarter_start": f"month({d}) IN (1, 4, 7, 10) AND day({d}) = 1",
        "is_quarter_end": f"month({d}) IN (3, 6, 9, 12) AND {d} = last_day({d})",
        "is_year_start": f"month({d}) = 1 AND day({d}) = 1",
        "is_year_end": f"month({d}) = 12 AND day({d}) = 31",
        "is_week_start": f"{dow} = 1",
        "is_week_end": f"{dow} = 7",
        "season": (f"CASE WHEN month({d}) IN (12, 1, 2) THEN 'Winter' WHEN month({d}) IN (3, 4, 5) THEN 'Spring' "
                   f"WHEN month({d}) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END"),
        "is_winter": f"month({d}) IN (12, 1, 2)",
        "is_spring": f"month({d}) IN (3, 4, 5)",
        "is_summer": f"month({d}) IN (6, 7, 8)",
        "is_autumn": f"month({d}) IN (9, 10, 11)",
    }


def date_columns(d: str) -> dict:
    return {k: F.expr(v) for k, v in date_columns_sql(d).items()}


def add_date_features(df: DataFrame, holidays: DataFrame | None, date_col: str = "date",
                      country: str | None = None) -> DataFrame:
    """Add calendar columns and holiday flags for each row's date.

    ``holidays`` is the output of ``holiday_calendar``, one row per country and date.
    """
    d = F.col(date_col)
    df = df.withColumns({k: v for k, v in date_columns(date_col).items() if k != "date"})
    if holidays is None:
        return df.withColumns({"is_holyday": F.lit(0), "holyday_name": F.lit("N/A")})
    cal = holidays
    if country is not None:
        cal = cal.filter(F.col("country") == country)
    cal = (cal.groupBy("date").agg(F.min_by("holiday_name", F.struct("country")).alias("_hname"))
           .withColumnRenamed("date", "_hdate"))
    df = df.join(cal, d == F.col("_hdate"), "left")
    return (df.withColumns({"is_holyday": F.col("_hname").isNotNull().cast("int"),
                            "holyday_name": F.coalesce(F.col("_hname"), F.lit("N/A"))})
            .drop("_hdate", "_hname"))


def time_columns_sql(t: str) -> dict:
    """SQL of the 18 clock columns of time column ``t``.

    Morning is 05-11, afternoon 12-16, evening 17-20 and night the rest.  Noon,
    midday and midnight match the exact second.
    """
    t = f"`{t}`"
    h, m, s = f"hour({t})", f"minute({t})", f"second({t})"
    h12 = f"(CASE WHEN {h} % 12 = 0 THEN 12 ELSE {h} % 12 END)"
    exact = f"({m} = 0 AND {s} = 0)"
    return {
        "time_id": f"CAST({h} * 10000 + {m} * 100 + {s} AS INT)",
        "time_12": f"format_string('%02d:%02d:%02d', {h12}, {m}, {s})",
        "time_24": f"format_string('%02d:%02d:%02d', {h}, {m}, {s})",
        "hour_12": h12,
        "hour_24": h,
        "minute": m,
        "second": s,
        "meridiem": f"CASE WHEN {h} < 12 THEN 'AM' ELSE 'PM' END",
        "is_am": f"{h} < 12",
        "is_pm": f"{h} >= 12",
        "part_of_day": (f"CASE WHEN {h} BETWEEN 5 AND 11 THEN 'morning' WHEN {h} BETWEEN 12 AND 16 THEN 'afternoon' "
                        f"WHEN {h} BETWEEN 17 AND 20 THEN 'evening' ELSE 'night' END"),
        "is_morning": f"{h} BETWEEN 5 AND 11",
        "is_afternoon": f"{h} BETWEEN 12 AND 16",
        "is_evening": f"{h} BETWEEN 17 AND 20",
        "is_night": f"({h} >= 21 OR {h} <= 4)",
        "is_noon": f"{h} = 12 AND {exact}",
        "is_midnight": f"{h} = 0 AND {exact}",
        "is_midday": f"{h} = 12 AND {exact}",
    }


def time_columns(t: str) -> dict:
    return {k: F.expr(v) for k, v in time_columns_sql(t).items()}


def add_time_features(df: DataFrame, local_col: str = "local_time") -> DataFrame:
    return df.withColumns(time_columns(local_col))


def clock_of_id(time_id: Column) -> Column:
    """A TIMESTAMP_NTZ on 2000-01-01 carrying the clock of a time key (hhmmss as a number)."""
    t = F.make_timestamp_ntz(F.lit(2000), F.lit(1), F.lit(1), (time_id / 10000).cast("int"),
                             ((time_id % 10000) / 100).cast("int"), time_id % 100)
    return t


def date_of_id(date_id: Column) -> Column:
    return F.make_date((date_id / 10000).cast("int"), ((date_id % 10000) / 100).cast("int"),
                       (date_id % 100).cast("int"))
