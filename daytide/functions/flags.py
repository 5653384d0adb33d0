"""Parsing of loosely written configuration flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values of a manifest ``display`` flag that mean "show this column",
# compared after trimming and lower-casing.
DISPLAY_TRUE_VALUES = ("true", "1", "yes", "y")

# Text value of a spec's ``is_active`` flag that marks an active dataset,
# compared after trimming and lower-casing.
ACTIVE_TRUE_VALUE = "true"


def display_flag(text: Column) -> Column:
    """True when a manifest display flag says to show the column; null and
    any other text are false."""
    return F.coalesce(F.lower(F.trim(text)).isin(*DISPLAY_TRUE_VALUES), F.lit(False))


def active_flag(text: Column) -> Column:
    """True when a spec's activity flag marks the dataset active."""
    return F.coalesce(F.lower(F.trim(text)) == F.lit(ACTIVE_TRUE_VALUE), F.lit(False))


def display_flag_value(value: object) -> bool:
    """Python form of :func:`display_flag` for manifests read from JSON.

    A JSON ``true`` counts; numbers and anything else do not.
    """
    if value is True:
        return True
    if isinstance(value, str):
        return value.strip().lower() in DISPLAY_TRUE_VALUES
    return False
