"""Column expressions shared by several operators. All of them run in the JVM."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    translate,
    when,
)


def text_or_empty(text: Column | str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses the much faster built-in ``lower``."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)
