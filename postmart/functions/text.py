"""Identifier-safe text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postmart.functions._util import col


def slugify(text) -> Column:
    """A lower-case identifier: runs of spaces and '-' become '_', anything outside
    a-z, 0-9 and '_' is dropped, and a leading digit gets a '_' in front.

    NULL, or a name with nothing left, gives ''.
    """
    s = F.lower(col(text))
    s = F.regexp_replace(s, "[ -]+", "_")
    s = F.regexp_replace(s, "[^a-z0-9_]", "")
    s = F.when(s.rlike("^[0-9]"), F.concat(F.lit("_"), s)).otherwise(s)
    return F.coalesce(s, F.lit(""))
