"""String normalization."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase ASCII letters, collapse whitespace to single spaces and trim the result."""
    return F.trim(F.regexp_replace(ascii_lower(name), r"[ \t\r\n]+", " "))
