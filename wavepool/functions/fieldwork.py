"""Dates read from a hand-written fieldwork period such as ``March-April 1995``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Assume fieldwork ends on the 28th, the latest day that is valid in every month.
LAST_DAY = 28


def fieldwork_year(timeframe: Column) -> Column:
    """Extract the fieldwork start year from the first four consecutive digits."""
    return F.regexp_substr(timeframe, F.lit("[0-9]{4}")).cast("int")


def fieldwork_months(timeframe: Column) -> tuple[Column, Column]:
    """Extract the first and second month numbers. Each is null unless given as a full English month name."""
    month_names = F.split(F.regexp_replace(timeframe, r"[0-9\s]", ""), "-")
    month_lookup = F.map_from_arrays(
        F.lit(list(MONTHS)), F.sequence(F.lit(1), F.lit(len(MONTHS)))
    )
    return F.try_element_at(month_lookup, F.get(month_names, 0)), F.try_element_at(
        month_lookup, F.get(month_names, 1)
    )


def fieldwork_bounds(
    year: Column, first_month: Column, second_month: Column
) -> tuple[Column, Column]:
    """Return the fieldwork start and end dates. A second month before the first rolls over to the next year."""
    end_month = F.coalesce(second_month, first_month)
    end_year = year + (end_month < first_month).cast("int")
    return (
        F.make_date(year, first_month, F.lit(1)),
        F.make_date(end_year, end_month, F.lit(LAST_DAY)),
    )


def fieldwork_midpoint(start: Column, end: Column) -> Column:
    """Return the midpoint date of the fieldwork period, rounded down."""
    return F.date_add(start, F.floor(F.datediff(end, start) / 2).cast("int"))
