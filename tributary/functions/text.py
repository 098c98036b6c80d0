"""Splitting text the way the JVM's ``String.split`` does."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_like_java(text: Column, delimiter: str) -> Column:
    """Split ``text`` on a ``delimiter`` of one character, dropping trailing empty fields.

    Spark's ``split`` keeps trailing empty strings; ``String.split`` does not.
    Leading and inner empty fields survive in both. So an empty text gives
    ``[""]``, a text made only of delimiters gives ``[]``, and otherwise the
    text is split after its trailing delimiters are removed. Null gives null.
    """
    if len(delimiter) != 1:
        raise ValueError("the delimiter must be one character")
    stripped = F.rtrim(text, F.lit(delimiter))
    return (F.when(text.isNull(), F.lit(None).cast("array<string>"))
            .when(text == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, re.escape(delimiter), -1)))
