"""Measures: age bands, regions, exact rounding and shares."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hexagone.geography import REGION_BY_PREFIX, prefixes_of

# Age bands of the reports, in display order.
AGE_BANDS = ["0-17", "18-35", "36-50", "51-65", "65+"]


def age_band(col):
    """Band of a stored age; 65 is in ``51-65`` and a NULL age falls in ``65+``."""
    age = _col(col)
    return (
        F.when(age < 18, "0-17")
        .when(age <= 35, "18-35")
        .when(age <= 50, "36-50")
        .when(age <= 65, "51-65")
        .otherwise("65+")
    )


def age_band_rank(col):
    """Position of a band in display order, for sorting."""
    band = _col(col)
    rank = F.lit(None).cast("int")
    for i, label in reversed(list(enumerate(AGE_BANDS))):
        rank = F.when(band == label, i).otherwise(rank)
    return rank


def _region_map():
    pairs = []
    for prefix, region in sorted(REGION_BY_PREFIX.items()):
        pairs += [F.lit(prefix), F.lit(region)]
    return F.create_map(*pairs)


def postal_region(col):
    """Region of a postal code's first two characters; NULL when unmapped."""
    return F.try_element_at(_region_map(), F.substring(_col(col).cast("string"), 1, 2))


def in_region(col, region):
    """Predicate keeping codes of ``region``; None when no filter applies."""
    prefixes = prefixes_of(region)
    if prefixes is None:
        return None
    return F.substring(_col(col), 1, 2).isin(prefixes)


def ratio_rounded(numerator, denominator, scale=100, digits=2):
    """``numerator * scale / denominator`` rounded half away from zero.

    Computed exactly in integer arithmetic from the ratio of two non-negative
    counts, so 1.005 rounds to 1.01 on every engine.  NULL when the
    denominator is 0 or NULL.
    """
    n, d = _col(numerator).cast("long"), _col(denominator).cast("long")
    unit = 10 ** digits
    # round(n * scale * unit / d) = floor((2 * n * scale * unit + d) / (2 * d)),
    # taken as an exact integer division (a - a % b is a multiple of b).
    a = n * (2 * scale * unit) + d
    b = d * 2
    quotient = (a - a % b) / b
    return F.when(d > 0, (quotient / F.lit(unit)).cast("double"))


def quotient_rounded(total, count, digits=2):
    """A decimal total over a count, rounded once, half away from zero, as a double.

    Dividing first would already round the quotient to a few places, and
    72.494999998 would end as 72.50.  NULL when the count is 0 or NULL.
    """
    t, n = _col(total).try_cast("decimal(34,8)"), _col(count).cast("decimal(18,0)")
    a = (F.abs(t) * F.lit(2 * 10 ** digits) + n).try_cast("decimal(38,8)")
    b = n * F.lit(2)
    whole = (a - a % b) / b
    return F.when(n > 0, F.signum(t.cast("double")) * (whole / F.lit(10 ** digits)).cast("double"))


def mean_rounded(col, digits=2):
    """Mean of non-NULL values, rounded once from their exact sum, as a double."""
    value = _col(col).try_cast("decimal(24,8)")
    return quotient_rounded(F.sum(value), F.count(value), digits)



def _col(c):
    return c if isinstance(c, Column) else F.col(c)
