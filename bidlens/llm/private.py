"""Finding and removing personal data, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.  Masking
these is not enough when other words point to the same person, so every found value is also
treated as a protected entity (Sanchez and Batet, "C-sanitized", 2016): over the whole
corpus, the pointwise mutual information between an entity and the terms around its mentions
is compared with the entity's own information content.  A term that carries most of that
information is generalised to a placeholder wherever the entity is mentioned.

Everything is built from Spark expressions and joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.session import checkpoint_root

# Patterns by kind.  Possessive quantifiers and the look-behind keep matching linear on long
# runs of word characters; they accept the same strings as the plain patterns.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a pattern to be tried at all (cheap to look for).
HINTS = {"ip": r"[0-9]\.[0-9]", "card": r"(?:[0-9][\x20-]?){14}", "phone": r"\+[0-9]"}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
TERM = r"[\p{L}\p{N}]+"

REACH = 60
MIN_CONTEXTS = 3
DISCLOSURE = 0.8
BROADCAST_ROWS = 20_000

SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _located(text: Column, pattern: Column, kind: str, rank: int) -> Column:
    """Every match with its start and end in code points: matches and the gaps between them
    alternate, so their lengths add up to the positions."""
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, pattern, -1)
    pairs = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda gap, hit: F.struct(
        F.length(gap).alias("gap"), hit.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.aggregate(pairs, start, step, lambda state: state["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """True when the doubled-alternate digit sum, from the right, is a multiple of ten."""
    backwards = F.split(F.reverse(digits), "")
    values = F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(span: Column, kind: str) -> Column:
    value = span["value"]
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(14, 19), _luhn(_digits(value))) \
            .otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def personal_spans(text: Column) -> Column:
    """Spans of personal data in ``text``, by start and then kind (empty for a null text)."""
    text = F.coalesce(text, F.lit(""))
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        likely = F.contains(text, F.lit("@")) if kind == "email" else text.rlike(HINTS[kind])
        spans = F.filter(_located(text, F.lit(pattern), kind, rank),
                         lambda s: _valid(s, kind))
        found.append(F.when(likely, spans).otherwise(F.array().cast(SPAN)))
    return F.array_sort(F.concat(*found))


def _entity(span: Column) -> Column:
    """One spelling per protected value: lower-case addresses, digits alone for numbers."""
    return F.concat(span["kind"], F.lit(":"), F.when(
        span["kind"].isin("card", "phone"), _digits(span["value"])).otherwise(F.lower(span["value"])))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def disclosing_terms(docs: DataFrame, reach: int = REACH, min_contexts: int = MIN_CONTEXTS,
                     disclosure: float = DISCLOSURE) -> DataFrame:
    """``(entity, term)``: terms that give a protected entity away, from all of ``docs``.

    A term counts as seen with an entity when it stands within ``reach`` characters of a
    mention.  Equal surroundings count once, so copies of a text prove nothing, and fewer than
    ``min_contexts`` different ones are no evidence.  The term must carry ``disclosure`` of the
    entity's information content, given how common the term is in all texts.
    """
    mentions = docs.select("text", personal_spans(F.col("text")).alias("spans")) \
        .where(F.size("spans") > 0).select("text", F.explode("spans").alias("span"))
    before = F.substring(F.col("text"), F.greatest(F.lit(1), F.col("span.start") + 1 - reach),
                         F.least(F.lit(reach), F.col("span.start")))
    after = F.substring(F.col("text"), F.col("span.end") + 1, F.lit(reach))
    around = F.concat(F.regexp_replace(before, rf"^{TERM}", ""), F.lit(" "),
                      F.regexp_replace(after, rf"{TERM}$", ""))
    seen = mentions.select(_entity(F.col("span")).alias("entity"), F.lower(around).alias("around")) \
        .groupBy("entity", F.xxhash64("around").alias("context")).agg(F.min("around").alias("around"))
    checkpoint_root(docs.sparkSession)
    seen = seen.checkpoint()
    contexts = seen.groupBy("entity").agg(F.count(F.lit(1)).alias("contexts")) \
        .where(F.col("contexts") >= min_contexts).checkpoint()  # lets the join split a common entity
    together = seen.join(contexts, "entity").select(
        "entity", "contexts", F.explode(_terms(F.col("around"))).alias("term")) \
        .groupBy("entity", "term").agg(F.count(F.lit(1)).alias("both"), F.max("contexts").alias("contexts")) \
        .where(F.col("both") >= min_contexts).checkpoint()
    if together.isEmpty():
        return together.select("entity", "term")
    # The corpus seen as windows as long as a context: how often would a term fall into one?
    words = docs.select(F.explode(F.split("text", " ")).alias("word")).groupBy("word") \
        .agg(F.count(F.lit(1)).alias("times"))
    spread = words.select("times", F.explode(F.regexp_extract_all(
        F.lower("word"), F.lit(TERM), F.lit(0))).alias("term")) \
        .groupBy("term").agg(F.sum("times").alias("times"))
    length = docs.agg(F.sum(F.length("text"))).first()[0]
    windows = F.lit(max(1.0, length / (2 * reach)))
    information = F.log2(windows / F.col("contexts"))
    mutual = F.log2(windows * F.col("both") / (F.greatest("times", "both") * F.col("contexts")))
    return together.join(spread, "term") \
        .where((information > 0) & (mutual >= disclosure * information)).select("entity", "term")


def find_personal_data(docs: DataFrame, **thresholds: float) -> DataFrame:
    """Adds ``base_spans`` (patterns alone) and ``spans`` (with disclosing terms) to ``docs``.

    Whole texts are read; a null text counts as empty.  Positions are in code points, ends
    exclusive.  ``thresholds`` go to :func:`disclosing_terms`.  Columns already carrying these
    names are replaced; repeated rows each get their spans.
    """
    kept = docs.drop("base_spans", "spans")
    found = kept.withColumn("base_spans", personal_spans(F.col("text")))
    checkpoint_root(docs.sparkSession)
    pairs = disclosing_terms(docs, **thresholds).checkpoint()
    if pairs.isEmpty():
        return found.withColumn("spans", F.col("base_spans"))
    key = F.xxhash64("text", F.reverse("text"))
    mentions = docs.select(key.alias("_text"), personal_spans(F.col("text")).alias("spans")) \
        .select("_text", F.explode("spans").alias("span")) \
        .select("_text", _entity(F.col("span")).alias("entity")).distinct()
    by_text = mentions.join(pairs, "entity").groupBy("_text") \
        .agg(F.array_join(F.array_sort(F.collect_set("term")), "|").alias("_terms")).checkpoint()
    small = by_text.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    joined = found.withColumn("_text", key).join(F.broadcast(by_text) if small else by_text,
                                                 "_text", "left")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.col("_terms"), F.lit(r")(?![\p{L}\p{N}])"))
    terms = F.when(F.col("_terms").isNotNull(), _located(F.col("text"), pattern, "term", len(PATTERNS))) \
        .otherwise(F.array().cast(SPAN))
    return joined.withColumn("spans", F.array_sort(F.concat("base_spans", terms))) \
        .drop("_text", "_terms")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets, such as ``[EMAIL]``; spans
    that overlap share the first one's placeholder.  A null text stays null."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        fresh = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(fresh, F.concat(
            state["out"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]")))
            .otherwise(state["out"]).alias("out"))

    rest = F.aggregate(spans, start, step, lambda s: F.concat(
        s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: reduce(
        lambda a, b: F.concat(a, F.lit(":"), b), [s["kind"], s["start"].cast("string"),
                                                   s["end"].cast("string")])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
