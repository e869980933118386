"""Normalization of free-text fields."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, trim, when


def normalize_country(country: Column) -> Column:
    """Trim and lowercase the country name, returning ``unknown`` if it is null or blank."""
    trimmed = trim(country)
    return when(trimmed != "", lower(trimmed)).otherwise("unknown")
