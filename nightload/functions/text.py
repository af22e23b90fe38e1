"""Column expressions for cleaning free-text values."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim, when

# Placeholder values that the ordering system stores for blank fields.
_BLANK_MARKERS = ("", '""')


def fold(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters. Other letters are unchanged, regardless of locale."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def blank_to_null(text: Column) -> Column:
    """Replace blank-field placeholders with null."""
    return when(~text.isin(*_BLANK_MARKERS), text)


def try_parse_int(text: Column) -> Column:
    """Parse a signed 32-bit integer, allowing surrounding spaces. Return null for any other input."""
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("int"))
