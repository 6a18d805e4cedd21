"""Parsing of dates typed by hand in mixed formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of a date: month/day/year with or without zero padding,
# ISO year-month-day, and a bare year standing for 1 January.
US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
YEAR_ONLY = r"^[0-9]{4}$"


def parse_mixed_date(c) -> Column:
    """Parse M/D/YYYY, YYYY-MM-DD or YYYY text into a DATE.

    Anything else, including impossible calendar dates, gives NULL.
    """
    s = F.trim(F.col(c) if isinstance(c, str) else c)
    return (
        F.when(s.rlike(US_DATE), F.try_to_date(s, "M/d/yyyy"))
        .when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(YEAR_ONLY), F.try_to_date(s, "yyyy"))
    )
