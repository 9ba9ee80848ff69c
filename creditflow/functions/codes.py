"""Constants and column expressions for interpreting credit register codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import trim

from creditflow.functions.text import is_blank, is_true, zero_pad_keep_last

PERSON_CLIENT_TYPE = "1"
EXIT_PREFIX = "03"

# Clients with a total balance below this threshold and no reported exit are not reported individually.
REPORTING_THRESHOLD = 200


def is_person(client_type: Column | str) -> Column:
    return is_true(trim(client_type) == PERSON_CLIENT_TYPE)


def is_exit(info_type: Column) -> Column:
    """Check whether an information type marks the operation as exiting the register."""
    return is_true(info_type.startswith(EXIT_PREFIX))


def is_complete_allocation(
    reason: Column | str, allocation_date: Column | str
) -> Column:
    """Check whether a stage allocation has both a reason and a date."""
    return ~is_blank(reason) & ~is_blank(allocation_date)


def control_type(text: Column | str) -> Column:
    """Normalize a company's control type to its two-digit code."""
    return zero_pad_keep_last(text, 2, zeros=1)
