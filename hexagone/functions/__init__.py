"""Column expressions shared by the warehouse builds and the reports."""

from hexagone.functions.calendar import (
    CALENDAR_DAYS,
    CALENDAR_START,
    MONTHS_FR,
    WEEKDAYS_FR,
    calendar_date,
    calendar_id,
    month_name_fr,
    weekday_name_fr,
    weekday_sunday_zero,
)
from hexagone.functions.measures import (
    AGE_BANDS,
    age_band,
    age_band_rank,
    in_region,
    mean_rounded,
    quotient_rounded,
    postal_region,
    ratio_rounded,
)
from hexagone.functions.parsing import (
    clock_minutes,
    completed_years,
    duration_minutes,
    is_decimal_text,
    parse_double,
    parse_int,
    parse_iso_date,
    repair_year_date,
)
from hexagone.functions.text import ALPHABETS, code_prefix, fold_fullwidth, fullwidth, normalize_name

__all__ = [
    "AGE_BANDS", "ALPHABETS", "CALENDAR_DAYS", "CALENDAR_START", "MONTHS_FR", "WEEKDAYS_FR",
    "age_band", "age_band_rank", "calendar_date", "calendar_id", "clock_minutes", "code_prefix",
    "completed_years", "duration_minutes", "fold_fullwidth", "fullwidth", "in_region",
    "is_decimal_text", "mean_rounded", "quotient_rounded", "month_name_fr", "normalize_name", "parse_double",
    "parse_int", "parse_iso_date", "postal_region", "ratio_rounded", "repair_year_date",
    "weekday_name_fr", "weekday_sunday_zero",
]
