"""Text expressions: full-width folding, name normalisation, code prefixes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_DIGITS = "0123456789"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def fullwidth(ascii_chars):
    """The full-width forms (U+FF01..U+FF5E) of printable ASCII characters."""
    return "".join(chr(ord(c) + 0xFEE0) for c in ascii_chars)


# Characters each alphabet folds from full-width to ASCII.  Everything else
# (accents, case, full-width space, comma, '．' outside numbers) is kept.
ALPHABETS = {
    # ids and names of the staff registry and survey text columns
    "text": ASCII_DIGITS + ASCII_UPPER + ASCII_LOWER + "-",
    # the survey's data dictionary also folds the underscore
    "name": ASCII_DIGITS + ASCII_UPPER + ASCII_LOWER + "_-",
    # counts and scores: digits and the decimal point
    "number": ASCII_DIGITS + ".",
    # survey grade: digits and the letters A to J only
    "grade": ASCII_DIGITS + "ABCDEFGHIJ",
    # registry identifiers: digits only
    "digits": ASCII_DIGITS,
}


def fold_fullwidth(col, alphabet="text"):
    """Map full-width characters of ``alphabet`` to ASCII; NULL stays NULL."""
    chars = ALPHABETS[alphabet]
    return F.translate(_col(col), fullwidth(chars), chars)


def normalize_name(col):
    """Upper-cased name without leading or trailing spaces, for record linkage."""
    return F.upper(F.trim(_col(col)))


def code_prefix(col, n):
    """First ``n`` characters of a code, read as text."""
    return F.substring(_col(col).cast("string"), 1, n)


def _col(c):
    return c if isinstance(c, Column) else F.col(c)
