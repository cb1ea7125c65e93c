"""Byte codecs for topic records, as built-in Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_utf8(text: Column) -> Column:
    """Text as UTF-8 bytes."""
    return F.encode(text, "UTF-8")


def encode_long(value: Column) -> Column:
    """A 64-bit integer as 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(value.cast("long")), 16, "0"))


def decode_long(value: Column) -> Column:
    """8 big-endian bytes back to a signed 64-bit integer."""
    return F.conv(F.hex(value), 16, -10).cast("long")
