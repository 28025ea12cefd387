"""Column expressions on hand-written edge cases."""

import datetime

import pytest
from pyspark.sql import functions as F

from hexagone.functions import (
    age_band,
    calendar_id,
    completed_years,
    duration_minutes,
    fold_fullwidth,
    in_region,
    mean_rounded,
    normalize_name,
    parse_double,
    parse_int,
    parse_iso_date,
    postal_region,
    ratio_rounded,
    repair_year_date,
)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_fold_text_keeps_accents_and_underscore(spark):
    assert one_column(spark, ["ＡＢ－１é＿", None], lambda c: fold_fullwidth(c, "text")) == ["AB-1é＿", None]


def test_fold_grade_stops_at_j(spark):
    assert one_column(spark, ["Ａ", "Ｋ", "Ｊ"], lambda c: fold_fullwidth(c, "grade")) == ["A", "Ｋ", "J"]


def test_fold_name_folds_underscore(spark):
    assert one_column(spark, ["ＮＯＭ＿１"], lambda c: fold_fullwidth(c, "name")) == ["NOM_1"]


def test_fold_digits_only(spark):
    assert one_column(spark, ["８０００１", "ＡＢ"], lambda c: fold_fullwidth(c, "digits")) == ["80001", "ＡＢ"]


def test_survey_score_parsing(spark):
    got = one_column(spark, ["７２．５", "72,5", "", None, " 61.25 "],
                     lambda c: parse_double(fold_fullwidth(c, "number")))
    assert got == [72.5, None, None, None, 61.25]


def test_parse_int_rounds_half_away_from_zero(spark):
    got = one_column(spark, [" 3", "2.5", "-2.5", "-1", "abc", "", None, "180"], parse_int)
    assert got == [3, 3, -3, -1, None, None, None, 180]


def test_parse_iso_date_is_strict(spark):
    got = one_column(spark, ["2019-03-04", "2019-02-30", "04/03/2019", "1950", "2019-3-4", "N/A", None],
                     parse_iso_date)
    assert got == [datetime.date(2019, 3, 4), None, None, None, None, None, None]


def test_repair_year_date(spark):
    got = one_column(spark, ["2019", "2019-03-04", "2019-03", "2019-02-30", "12/03/2019", None], repair_year_date)
    assert got == [datetime.date(2019, 1, 1), datetime.date(2019, 3, 4), None, None, None, None]


def test_duration_minutes_ignores_seconds_and_goes_negative(spark):
    df = spark.createDataFrame(
        [("09:00:59", "09:30:00"), ("23:50:00", "00:10:00"), ("10:00:00", None)], "a string, b string"
    )
    got = [r[0] for r in df.select(duration_minutes("a", "b")).collect()]
    assert got == [30, -1420, None]


def test_age_bands(spark):
    got = one_column(spark, [17, 18, 35, 36, 50, 51, 65, 66, None], age_band, "int")
    assert got == ["0-17", "18-35", "18-35", "36-50", "36-50", "51-65", "51-65", "65+", "65+"]


def test_postal_region(spark):
    got = one_column(spark, ["01000", "20000", "2A004", "97400", "Paris", None, "75011"], postal_region)
    assert got == ["Auvergne-Rhône-Alpes", "Corse", None, None, None, None, "Île-de-France"]


def test_region_filter():
    assert in_region("code_lieu", "Toutes") is None
    assert in_region("code_lieu", "Atlantide") is None
    assert in_region("code_lieu", "Bretagne") is not None


def test_ratio_rounding_is_exact(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (201, 200), (1, 0), (0, 5), (1, 11)], "n long, d long")
    got = [r[0] for r in df.select(ratio_rounded("n", "d")).collect()]
    # 100.5 rounds up; 1/0 has no ratio
    assert got == [33.33, 66.67, 100.5, None, 0.0, 9.09]
    df2 = spark.createDataFrame([(2010, 2000)], "n long, d long")
    assert df2.select(ratio_rounded("n", "d", scale=1)).first()[0] == 1.01


def test_mean_rounded_uses_the_exact_mean(spark):
    df = spark.createDataFrame([(71.51,), (68.44,), (69.49,), (63.02,)], "x double")
    assert df.agg(mean_rounded("x")).first()[0] == 68.12


def test_normalize_name_keeps_accents(spark):
    # Names made up for the test.
    assert one_column(spark, [" dupont ", "élodie"], normalize_name) == ["DUPONT", "ÉLODIE"]


def test_calendar_id_bounds(spark):
    got = one_column(spark, [datetime.date(2015, 1, 1), datetime.date(2024, 12, 31), datetime.date(2014, 12, 31),
                             datetime.date(2025, 1, 1), None], calendar_id, "date")
    assert got == [1, 3653, None, None, None]


def test_completed_years(spark):
    df = spark.createDataFrame(
        [(datetime.date(1950, 6, 20), datetime.date(2019, 6, 19)), (datetime.date(1950, 6, 20), datetime.date(2019, 6, 20))],
        "b date, d date",
    )
    assert [r[0] for r in df.select(completed_years("b", "d")).collect()] == [68, 69]


@pytest.mark.parametrize("alphabet", ["text", "name", "number", "grade", "digits"])
def test_every_alphabet_maps_one_to_one(alphabet):
    from hexagone.functions.text import ALPHABETS, fullwidth

    chars = ALPHABETS[alphabet]
    assert len(fullwidth(chars)) == len(chars)
    assert all(ord(f) - ord(a) == 0xFEE0 for f, a in zip(fullwidth(chars), chars))


def test_parse_int_accepts_only_plain_decimal_text(spark):
    assert one_column(spark, ["1e2", "+3", " 7.49 ", "-0.5"], parse_int) == [None, None, 7, -1]
