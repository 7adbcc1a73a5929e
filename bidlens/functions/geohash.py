"""Geohash cells as pure Column arithmetic (no UDF).

A six-character geohash holds 30 bits: 15 longitude and 15 latitude bits, interleaved
starting with longitude, most significant first, five bits per base-32 character.
Each coordinate's 15 bits are its bisection index: ``floor(v / (range / 2^15))``
shifted to start at 0, with the top edge (lat 90, long 180) kept in the last cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidlens.functions.parsing import parse_double

# The geohash base-32 alphabet.
BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"

_BITS = 15
_CELLS = 1 << _BITS


def _interleave(a: int, b: int) -> int:
    """Bits a2 b1 a1 b0 a0 of a 3-bit and a 2-bit value."""
    return (((a >> 2) & 1) << 4 | ((b >> 1) & 1) << 3 | ((a >> 1) & 1) << 2
            | (b & 1) << 1 | (a & 1))


# Character of each (3-bit, 2-bit) pair, indexed by a * 4 + b: every geohash character
# alternates the bits of its two coordinates, starting with the one that gives 3 bits.
PAIR_CHARS = "".join(BASE32[_interleave(a, b)] for a in range(8) for b in range(4))


def _index(v: Column, span: float) -> Column:
    raw = F.floor(v / F.lit(span / _CELLS)) + F.lit(_CELLS // 2)
    return F.least(raw, F.lit(_CELLS - 1)).cast("int")


def _char(three: Column, three_shift: int, two: Column, two_shift: int) -> Column:
    a = F.shiftright(three, three_shift).bitwiseAND(7)
    b = F.shiftright(two, two_shift).bitwiseAND(3)
    return F.substring(F.lit(PAIR_CHARS), a * 4 + b + 1, 1)


def _on_grid(lat: Column, lon: Column) -> Column:
    return ~F.isnan(lat) & ~F.isnan(lon) & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def cell_position(lat: Column, lon: Column) -> Column:
    """``struct(x, y)``: the cell's column and row on the grid of all cells; null when a coordinate
    is NaN or outside [-90, 90] x [-180, 180]."""
    return F.when(_on_grid(lat, lon), F.struct(_index(lon, 360.0).alias("x"), _index(lat, 180.0).alias("y")))


def cell_name(x: Column, y: Column) -> Column:
    """The geohash of a cell by its column and row.

    Character 2k takes 3 longitude bits and 2 latitude bits, character 2k+1 the
    reverse, so each character is one lookup in ``PAIR_CHARS``; the expression stays
    small enough for whole-stage code generation.
    """
    chars = []
    for k in range(3):
        chars.append(_char(x, 12 - 5 * k, y, 13 - 5 * k))
        chars.append(_char(y, 10 - 5 * k, x, 10 - 5 * k))
    return F.concat(*chars)


def cell_centre(x: Column, y: Column) -> tuple[Column, Column]:
    """Latitude and longitude of a cell's middle."""
    return (y + 0.5) * F.lit(180.0 / _CELLS) - 90, (x + 0.5) * F.lit(360.0 / _CELLS) - 180


def geohash6(lat: Column, lon: Column) -> Column:
    """Cell of numeric coordinates; null when NaN or outside [-90, 90] x [-180, 180]."""
    return F.when(_on_grid(lat, lon), cell_name(_index(lon, 360.0), _index(lat, 180.0)))


def geohash6_text(lat_text: Column, lon_text: Column) -> Column:
    """Cell of text coordinates parsed by the ingest double rule (bad text is 0.0)."""
    return geohash6(parse_double(lat_text), parse_double(lon_text))
