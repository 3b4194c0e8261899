"""Strict parsers for raw source text. Values that do not match the expected format become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, when

from duecast.functions import ColumnOrName, as_column

# Null marker used in the source files.
NULL_TOKEN = "\\N"

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
AMOUNT_PATTERN = "-?[0-9]+(?:[.][0-9]+)?"

# Maps the raw gender values in profiles to the English labels used in feature names.
GENDER_TRANSLATIONS = {"男": "male", "女": "female"}


def null_if_token(text: ColumnOrName) -> Column:
    return nullif(as_column(text), lit(NULL_TOKEN))


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, the end anchor rejects a trailing newline."""
    return as_column(text).rlike(rf"\A{pattern}\z")


def strict_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date formatted exactly as yyyy-MM-dd."""
    return when(matches(text, DATE_PATTERN), as_column(text).try_cast("date"))


def strict_amount(text: ColumnOrName) -> Column:
    """Parse a double from ASCII digits with an optional minus sign and an optional fractional part."""
    return when(matches(text, AMOUNT_PATTERN), as_column(text).try_cast("double"))


def translate_gender(gender: ColumnOrName = "gender") -> Column:
    """Translate the two known gender values, leaving all other values unchanged."""
    gender = as_column(gender)
    return coalesce(
        *[when(gender == raw, label) for raw, label in GENDER_TRANSLATIONS.items()],
        gender,
    )
