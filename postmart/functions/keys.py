"""Keys: hashed surrogate keys, natural ids and ids carried in file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postmart.functions._util import col


def surrogate_key(*cols, null_token: str = "") -> Column:
    """Lower-case MD5 hex of the columns' text joined by '-'.

    A NULL field contributes ``null_token`` (by default ''), so the dashes stay
    and ('a', NULL, 'c') hashes 'a--c'. Build keys from strings, integers,
    decimals, dates and timestamps; a double's text form can change the hash.
    """
    if len(cols) == 1 and isinstance(cols[0], (list, tuple)):
        cols = tuple(cols[0])
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    parts = [F.coalesce(col(c).cast("string"), F.lit(null_token)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def reseller_id_from_filename(name) -> Column:
    """The reseller id in a feed file name such as ``DailySales_<date>_<id>.csv``.

    Takes the text after the last '_', cuts it at its first '.', and reads the
    rest as a bigint. NULL when the name has no '_' or that text is empty or not
    all digits. The date part of the name is never used.
    """
    name = col(name)
    stem = F.substring_index(F.substring_index(name, "_", -1), ".", 1)
    return F.when(name.contains("_") & stem.rlike(r"^[0-9]+\z"), stem.try_cast("bigint"))


def customer_natural_id(reseller_id, transaction_id) -> Column:
    """'<reseller>-<transaction>': the customer of a reseller sale, which has no customer id of its own.

    NULL when either part is NULL.
    """
    return F.concat(col(reseller_id).cast("string"), F.lit("-"), col(transaction_id))


def commission_paid(amount, pct) -> Column:
    """Amount times commission fraction, rounded half-up to cents; NULL if either is NULL."""
    return F.round(col(amount) * col(pct), 2).cast("decimal(18,2)")
