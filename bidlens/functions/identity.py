"""Device identity: which of the 15 device-id columns names the user.

Ids are read in a fixed priority order; the user id is the id's prefix, a colon, one
space and the untrimmed value (for example ``IM: 860...``).  The log's ``userid`` and
``uuid`` columns play no part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidlens.functions.parsing import is_not_blank

# Device-id columns and their prefixes, highest priority first.
ID_PRIORITY: list[tuple[str, str]] = [
    ("imei", "IM"), ("mac", "MC"), ("openudid", "OD"), ("androidid", "AD"), ("idfa", "ID"),
    ("imeimd5", "IMM"), ("macmd5", "MCM"), ("openudidmd5", "ODM"), ("androididmd5", "ADM"),
    ("idfamd5", "IDM"),
    ("imeisha1", "IMS"), ("macsha1", "MCS"), ("openudidsha1", "ODS"), ("androididsha1", "ADS"),
    ("idfasha1", "IDS"),
]

ID_COLUMNS: list[str] = [c for c, _ in ID_PRIORITY]


def is_identified() -> Column:
    """An event is identified when any device id is a non-null string other than ''."""
    return reduce(lambda a, b: a | b,
                  [F.col(c).isNotNull() & (F.col(c) != "") for c in ID_COLUMNS])


def _prefixed(column: str, prefix: str) -> Column:
    c = F.col(column)
    return F.when(is_not_blank(c), F.concat(F.lit(prefix + ": "), c))


def user_id() -> Column:
    """The prefixed value of the highest-priority non-blank id; null when all are blank."""
    return F.coalesce(*[_prefixed(c, p) for c, p in ID_PRIORITY])


def all_user_ids() -> Column:
    """Every non-blank prefixed id, in priority order (possibly empty)."""
    return F.filter(F.array(*[_prefixed(c, p) for c, p in ID_PRIORITY]),
                    lambda x: x.isNotNull())
