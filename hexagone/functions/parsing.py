"""Tolerant parsing of text read from operational files.

Every parser returns NULL for text it cannot read instead of failing the job,
so one malformed line never aborts a load.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
BARE_YEAR = r"^[0-9]{4}\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"


def parse_iso_date(col):
    """A valid calendar date written ``yyyy-MM-dd``; anything else gives NULL.

    ``20/06/1950``, a bare year, ``2019-2-3`` and ``2019-02-30`` all give NULL.
    """
    c = _col(col)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def repair_year_date(col):
    """Death-register dates: a bare four-digit year means 1 January of it.

    Otherwise the text must be a valid ``yyyy-MM-dd`` date; ``2019-03``,
    ``12/03/2019`` and ``2019-02-30`` give NULL.
    """
    c = _col(col)
    return F.when(
        c.rlike(BARE_YEAR), F.make_date(c.cast("int"), F.lit(1), F.lit(1))
    ).otherwise(parse_iso_date(c))


def is_decimal_text(col):
    """True when trimmed text is an optional minus, digits and optional decimals."""
    return F.coalesce(F.trim(_col(col)).rlike(DECIMAL_TEXT), F.lit(False))


def parse_int(col):
    """Text to integer, decimals rounding half away from zero; else NULL.

    Readable text is, once trimmed, an optional minus sign, digits and
    optional decimals (the same rule the stay quarantine applies): ``' 3'``
    gives 3, ``'2.5'`` gives 3, ``'-2.5'`` gives -3; ``'abc'``, ``''``,
    ``'1e2'`` and ``'+3'`` give NULL.  Goes through an exact decimal so no
    float error creeps in.
    """
    text = F.trim(_col(col))
    return F.when(is_decimal_text(col), text.try_cast("decimal(38,0)").try_cast("int"))


def parse_double(col):
    """Plain decimal text to double; a decimal comma, ``1e2``, ``NaN`` or any other text gives NULL."""
    return F.when(is_decimal_text(col), F.trim(_col(col)).try_cast("double"))


def clock_minutes(col):
    """Minutes since midnight of ``HH:mm[:ss]`` text or of a timestamp, seconds ignored."""
    c = F.regexp_replace(_col(col).cast("string"), r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]", "")
    hours = F.nullif(F.regexp_extract(c, r"^\s*([0-9]{1,2}):([0-9]{1,2})", 1), F.lit(""))
    minutes = F.nullif(F.regexp_extract(c, r"^\s*([0-9]{1,2}):([0-9]{1,2})", 2), F.lit(""))
    return hours.try_cast("int") * 60 + minutes.try_cast("int")


def duration_minutes(start, end):
    """End minus start in whole minutes, seconds ignored.

    Negative across midnight (23:50 to 00:10 gives -1420); NULL if either end
    is NULL or unreadable.
    """
    return (clock_minutes(end) - clock_minutes(start)).cast("int")


def completed_years(birth, day):
    """Completed years of age on ``day`` for someone born on ``birth``."""
    b, d = _col(birth), _col(day)
    before_birthday = (F.month(d) < F.month(b)) | (
        (F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b))
    )
    return (F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def _col(c):
    return c if isinstance(c, Column) else F.col(c)
