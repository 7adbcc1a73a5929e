"""Device code tables for operating system, network and carrier tags.

Matches are exact and case-sensitive; anything else, null included, takes the table's
default.  The network code for WIFI really ends in a space, and the carrier codes reuse
the operating-system codes, so the two kinds of tag add up when merged.  Callers can
pass other tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# client value -> operating-system code; default D0001004
OS_CODES = {1: "D0001001", 2: "D0001002", 3: "D0001003"}
OS_DEFAULT = "D0001004"

# networkmannername -> network code; default D00020005
NETWORK_CODES = {"WIFI": "D00020001 ", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}
NETWORK_DEFAULT = "D00020005"

# ispname -> carrier code (China Mobile, China Unicom, China Telecom); default D0001004
CARRIER_CODES = {"移动": "D0001001", "联通": "D0001002", "电信": "D0001003"}
CARRIER_DEFAULT = "D0001004"


def code_of(column: str, table: dict, default: str) -> Column:
    """A ``CASE WHEN`` chain mapping exact values of ``column`` to codes."""
    expr = None
    for value, code in table.items():
        cond = F.col(column) == F.lit(value)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def os_code(table: dict = OS_CODES, default: str = OS_DEFAULT) -> Column:
    return code_of("client", table, default)


def network_code(table: dict = NETWORK_CODES, default: str = NETWORK_DEFAULT) -> Column:
    return code_of("networkmannername", table, default)


def carrier_code(table: dict = CARRIER_CODES, default: str = CARRIER_DEFAULT) -> Column:
    return code_of("ispname", table, default)
