"""Date parsing for database dumps and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lpad,
    month,
    regexp_substr,
    trim,
    try_to_date,
)

from creditflow.functions.text import trim_to_null

UNKNOWN_DATE = "UNKNOWN"

# (regex, format) pairs for the dates found in dumps. The first two allow arbitrary trailing text.
_DUMP_FORMATS = (
    (r"\A(?!0000)\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    (r"\A\d\d/\d\d/(?!0000)\d{4}", "dd/MM/yyyy"),
    (r"\A(?!0000)\d{4}-\d\d?-\d\d?\z", "yyyy-M-d"),
    (r"\A\d\d-[A-Za-z]{3}-(?!0000)\d{4}\z", "dd-MMM-yyyy"),
    (r"\A\d\d-[A-Za-z]{3}-\d\d\z", "dd-MMM-yy"),
)


def dump_date(text: Column | str) -> Column:
    """Parse a date in any supported dump format, ignoring time and time zone. Return null if parsing fails."""
    trimmed = trim(text)
    return coalesce(
        *(
            try_to_date(regexp_substr(trimmed, lit(pattern)), fmt)
            for pattern, fmt in _DUMP_FORMATS
        )
    )


def month_text(date_col: Column | str) -> Column:
    """Format the month of a date as a two-digit string."""
    return lpad(month(date_col).cast("string"), 2, "0")


def derive_business_date(file_name: Column | str, header_date: Column | str) -> Column:
    """Derive the business date from the file name's first eight consecutive digits, falling back to the header."""
    date_from_name = regexp_substr(file_name, lit("[0-9]{8}"))
    return coalesce(date_from_name, trim_to_null(header_date), lit(UNKNOWN_DATE))
