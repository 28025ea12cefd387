"""Calendar expressions: date parts, French labels and calendar ids.

The calendar dimension is a gapless run of days with ids from 1, so the id of
a date is plain arithmetic on the date.  Resolving it that way gives the same
result as a lookup join on the dimension without shuffling or broadcasting
anything.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default calendar: ten years of days, 2015-01-01 to 2024-12-31 (3,653 days).
CALENDAR_START = datetime.date(2015, 1, 1)
CALENDAR_DAYS = 3653

# French month names, January first.
MONTHS_FR = [
    "Janvier", "Février", "Mars", "Avril", "Mai", "Juin",
    "Juillet", "Août", "Septembre", "Octobre", "Novembre", "Décembre",
]

# French weekday names, Sunday first.
WEEKDAYS_FR = ["Dimanche", "Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi"]


def as_date(value):
    if isinstance(value, datetime.date):
        return value
    return datetime.date.fromisoformat(str(value))


def calendar_id(col, start=CALENDAR_START, days=CALENDAR_DAYS):
    """Calendar id of a date: 1 for ``start``; NULL when NULL or out of range."""
    start = as_date(start)
    offset = F.datediff(_col(col), F.lit(start))
    return F.when((offset >= 0) & (offset < days), (offset + 1).cast("int"))


def calendar_date(id_col, start=CALENDAR_START):
    """The date of a calendar id (inverse of :func:`calendar_id`)."""
    return F.date_add(F.lit(as_date(start)), (_col(id_col) - 1).cast("int"))


def weekday_sunday_zero(col):
    """Day of week with Sunday as 0 and Saturday as 6."""
    return (F.dayofweek(_col(col)) - 1).cast("int")


def month_name_fr(col):
    return F.element_at(F.array(*[F.lit(m) for m in MONTHS_FR]), F.month(_col(col)))


def weekday_name_fr(col):
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS_FR]), F.dayofweek(_col(col)))


def _col(c):
    return c if isinstance(c, Column) else F.col(c)
