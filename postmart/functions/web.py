"""URL parts with plain string rules (no decoding, scheme optional)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postmart.functions._util import col


def _strip(url: Column, schemes) -> Column:
    for scheme in schemes:
        url = F.replace(url, F.lit(scheme), F.lit(""))
    return url


def url_host(url) -> Column:
    """Host of a URL: every 'android-app://', 'http://' and 'https://' removed, then the
    text before the first '/', then before the first '?'. A port or user part stays."""
    s = _strip(col(url), ("android-app://", "http://", "https://"))
    return F.split_part(F.split_part(s, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(url) -> Column:
    """Path of a URL without its leading slash or query string.

    With a '/', the text after the first '/' cut before its first '?'; with only a
    '?', ''; with neither, the whole text once the scheme is removed.
    """
    s = _strip(col(url), ("http://", "https://"))
    slash = F.instr(s, "/")
    after = F.substr(s, slash + 1)
    return (F.when(slash > 0, F.split_part(after, F.lit("?"), F.lit(1)))
            .when(F.instr(s, "?") > 0, F.lit(""))
            .otherwise(s))


def url_parameter(url, name: str) -> Column:
    """Raw value of query parameter ``name``: the text after the first 'name=' up to the
    next 'name=' or '&'. Empty or absent gives NULL; nothing is decoded."""
    value = F.split_part(F.split_part(col(url), F.lit(f"{name}="), F.lit(2)), F.lit("&"), F.lit(1))
    return F.nullif(value, F.lit(""))
