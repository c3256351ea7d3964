"""Locale-independent Unicode case conversion. Plain ``upper`` and ``lower`` use the JVM locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_case(text: Column) -> Column:
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY")


def lower_case(text: Column) -> Column:
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")
