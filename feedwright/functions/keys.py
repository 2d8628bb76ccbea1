"""Surrogate keys for slot-and-place readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.functions.text import double_text, second_text


def slot_key_text(event_ts: str = "event_ts", latitude: str = "latitude",
                  longitude: str = "longitude") -> Column:
    """'YYYY-MM-DD HH:MM:SS|lat|lon'; NULL when any part is NULL.

    ``concat`` (not ``concat_ws``) is used on purpose: a NULL part must void the key.
    """
    return F.concat(second_text(event_ts), F.lit("|"), double_text(latitude), F.lit("|"),
                    double_text(longitude))


def md5_hex(text: Column) -> Column:
    """Lower-case hex MD5 of the text's UTF-8 bytes; NULL for NULL."""
    return F.md5(text.cast("binary"))
