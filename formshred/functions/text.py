"""Text classifiers used by profiles and reports, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's notion of white space (str.isspace), as a regular expression
# character class accepted by both Java and RE2.
UNICODE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DMY_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def blank_text(value: Column) -> Column:
    """True when the text is made only of white space (false for '')."""
    return value.rlike("^" + UNICODE_SPACE_CLASS + "+$")


def iso_date(value: Column) -> Column:
    """The date of an exact ``yyyy-MM-dd`` text naming a real day, else null."""
    return F.when(value.rlike(ISO_DATE), F.try_to_date(value, "yyyy-MM-dd"))


def dmy_date(value: Column) -> Column:
    """The date of an exact ``dd/MM/yyyy`` text naming a real day, else null."""
    return F.when(value.rlike(DMY_DATE), F.try_to_date(value, "dd/MM/yyyy"))


def usable_date(value: Column) -> Column:
    """An incident date written either way, as a date; null when not a real day."""
    return F.coalesce(iso_date(value), dmy_date(value))


def date_format_class(value: Column) -> Column:
    """'empty', 'iso', 'dmy' or 'other' for the text of a date field."""
    return (
        F.when(value == "", F.lit("empty"))
        .when(iso_date(value).isNotNull(), F.lit("iso"))
        .when(dmy_date(value).isNotNull(), F.lit("dmy"))
        .otherwise(F.lit("other"))
    )


def value_length(value: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(value)


def normalised_postcode(value: Column) -> Column:
    """Upper case with every white space character removed."""
    return F.upper(F.regexp_replace(value, UNICODE_SPACE_CLASS, ""))
