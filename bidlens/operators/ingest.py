"""Raw log text to the typed 85-column log.

A line is cut at every comma into at most L fields, L being the line's length (the
last field keeps the rest); empty fields count, trailing ones too, and quotes mean
nothing.  Only lines with exactly 85 fields are kept.  Integer fields accept an
optional sign and ASCII digits within 32 bits, doubles Java's decimal grammar
(``NaN``, ``Infinity``, ``1.5d``, padded values); anything else becomes 0.  Strings
stay as they are, a trailing carriage return included.

Everything is one narrow stage: scan, split, filter and project, with no shuffle and
no Python worker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.parsing import is_double_text, is_int_text, parse_double, parse_int
from bidlens.functions.schema import LOG_FIELDS, NUMERIC_FIELDS

WIDTH = len(LOG_FIELDS)


def field_count(value: F.Column) -> F.Column:
    """Fields of a line under the split rule, from its comma count alone.

    With the line's length L as split limit, a line with c commas has c + 1 fields,
    except that the count cannot exceed L: a line of only commas has c fields, and an
    empty line has one.  Commas are single bytes, so byte lengths (constant time)
    and one plain replace suffice; no line is split just to be counted.
    """
    size = F.octet_length(value)
    commas = size - F.octet_length(F.replace(value, F.lit(","), F.lit("")))
    return (F.when(size == 0, F.lit(1)).when(commas == size, commas)
            .otherwise(commas + 1))


def split_fields(value: F.Column) -> F.Column:
    """A kept line cut at its commas, empty fields included.  The last field keeps the rest,
    which shows in a line of exactly 85 commas: its length limits it to 85 fields, and the
    last one is a comma."""
    return F.split(value, ",", WIDTH)


def with_fields(lines: DataFrame) -> DataFrame:
    return lines.select("value", field_count(F.col("value")).alias("field_count"))


def type_fields(fields: F.Column) -> list[F.Column]:
    """The 85 typed, named columns of a split line."""
    out = []
    for i, (name, kind) in enumerate(LOG_FIELDS):
        raw = F.get(fields, i)
        if kind == "int":
            out.append(parse_int(raw).alias(name))
        elif kind == "double":
            out.append(parse_double(raw).alias(name))
        else:
            out.append(raw.alias(name))
    return out


def typed_log(lines: DataFrame) -> DataFrame:
    """Kept lines as the typed log (repeats included, no nulls)."""
    kept = with_fields(lines).where(F.col("field_count") == WIDTH)
    return kept.select(split_fields(F.col("value")).alias("fields")) \
        .select(*type_fields(F.col("fields")))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines ingest drops, unchanged, with their field count (an empty line has 1)."""
    return with_fields(lines).where(F.col("field_count") != WIDTH).select(
        "value", F.col("field_count").cast("int").alias("field_count"))


def field_faults(lines: DataFrame) -> DataFrame:
    """Per numeric column of kept lines: empty fields and non-empty fields that break the
    typing rule (and so become 0).  One aggregation pass, then one row per column."""
    kept = with_fields(lines).where(F.col("field_count") == WIDTH) \
        .select(split_fields(F.col("value")).alias("fields"))
    index = {name: i for i, (name, _) in enumerate(LOG_FIELDS)}
    aggs = []
    for name, kind in NUMERIC_FIELDS:
        raw = F.get(F.col("fields"), index[name])
        valid = is_int_text(raw) if kind == "int" else is_double_text(raw)
        aggs.append(F.count_if(raw == "").alias(f"{name}__empty"))
        aggs.append(F.count_if((raw != "") & ~valid).alias(f"{name}__bad"))
    totals = kept.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("column_name"), F.lit(k).alias("column_type"),
                              F.col(f"{n}__empty").alias("empty_fields"),
                              F.col(f"{n}__bad").alias("bad_fields"))
                     for n, k in NUMERIC_FIELDS])
    return totals.select(F.inline(rows))
