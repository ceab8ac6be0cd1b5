"""Retail calendar expressions: date parts, weeks, commercial holidays and display labels."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    cos,
    date_format,
    dayofmonth,
    format_string,
    get,
    lit,
    quarter,
    raise_error,
    sin,
    trunc,
    weekday,
    weekofyear,
    when,
)

from demandcast.functions.columns import ColumnOrName, as_column


class Holiday(NamedTuple):
    """A shopping period that falls on the same dates every year. Both bounds are inclusive."""

    name: str
    month: int
    first_day: int
    last_day: int


# Brazilian commercial holidays, in calendar order.
HOLIDAYS = (
    Holiday("mothers_day", 5, 8, 14),
    Holiday("lovers_day", 6, 8, 14),
    Holiday("fathers_day", 8, 8, 14),
    Holiday("black_friday", 11, 20, 30),
    Holiday("christmas", 12, 15, 31),
)

# Portuguese abbreviations for chart labels, starting at January and Monday respectively.
MONTH_LABELS = (
    "Jan",
    "Fev",
    "Mar",
    "Abr",
    "Mai",
    "Jun",
    "Jul",
    "Ago",
    "Set",
    "Out",
    "Nov",
    "Dez",
)
WEEKDAY_LABELS = ("Seg", "Ter", "Qua", "Qui", "Sex", "Sáb", "Dom")

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SATURDAY = 5


def try_parse_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse like ``try_parse_date``, but fail the query on invalid non-null input, quoting it in the error."""
    text = as_column(text)
    error_message = format_string("unreadable date '%s', expected yyyy-MM-dd", text)
    return when(
        text.isNotNull(), coalesce(try_parse_date(text), raise_error(error_message))
    )


def calendar_parts(ds: ColumnOrName = "ds") -> dict[str, Column]:
    """Return the weekday (Monday is 0), month, ISO week, day of month and quarter, keyed by column name."""
    return {
        "dow": weekday(ds),
        "month": F.month(ds),
        "iso_week": weekofyear(ds),
        "dom": dayofmonth(ds),
        "quarter": quarter(ds),
    }


def weekend_flag(ds: ColumnOrName = "ds") -> Column:
    """Return 1 for Saturdays and Sundays, otherwise 0."""
    return (weekday(ds) >= _SATURDAY).cast("int")


def cyclic_encoding(value: ColumnOrName, period: int) -> tuple[Column, Column]:
    """Encode a periodic value as sine and cosine so that, for example, December is adjacent to January."""
    angle = 2 * math.pi * as_column(value) / period
    return sin(angle), cos(angle)


def holiday_name(
    ds: ColumnOrName = "ds", holidays: Sequence[Holiday] = HOLIDAYS
) -> Column:
    """Return the name of the first holiday that includes the date, or null if none does."""
    month, day = F.month(ds), dayofmonth(ds)
    matches = [
        when((month == h.month) & day.between(h.first_day, h.last_day), h.name)
        for h in holidays
    ]
    return coalesce(*matches, lit(None).cast("string"))


def holiday_flag(
    ds: ColumnOrName = "ds", holidays: Sequence[Holiday] = HOLIDAYS
) -> Column:
    """Return 1 for dates within a commercial holiday, otherwise 0."""
    return holiday_name(ds, holidays).isNotNull().cast("int")


def week_of_month(ds: ColumnOrName = "ds") -> Column:
    """Return the week of the month: 1 for days 1-7, 2 for days 8-14 and so on up to 5, regardless of weekday."""
    return ceil(dayofmonth(ds) / 7).cast("int")


def week_start(ds: ColumnOrName = "ds") -> Column:
    """Return the Monday on or before the date."""
    return trunc(ds, "week")


def month_start(ds: ColumnOrName = "ds") -> Column:
    """Return the first day of the date's month."""
    return trunc(ds, "month")


def day_label(ds: ColumnOrName = "ds") -> Column:
    """Format the date as dd/MM/yyyy for chart labels."""
    return date_format(ds, "dd/MM/yyyy")


def month_label(month: ColumnOrName) -> Column:
    """Return the abbreviation for a month number (January is 1)."""
    return get(lit(list(MONTH_LABELS)), as_column(month) - 1)


def weekday_label(dow: ColumnOrName) -> Column:
    """Return the abbreviation for a weekday number (Monday is 0)."""
    return get(lit(list(WEEKDAY_LABELS)), as_column(dow))


def date_labels(ds: ColumnOrName = "ds") -> dict[str, Column]:
    """Return all display labels for a date, keyed by column name."""
    return {
        "day_label": day_label(ds),
        "iso_label": date_format(ds, "yyyy-MM-dd"),
        "month_label": month_label(F.month(ds)),
        "dow_label": weekday_label(weekday(ds)),
    }
