"""Personal data in texts: typed patterns, and terms that give protected values away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.  A
value can also be disclosed by words around it, such as a rare name that keeps
appearing beside one address.  Corpus counts measure this: for a term ``t`` near a
protected value ``e``, the point-wise mutual information between them, as a share
of the information content of ``e``, is

    1 - log(documents with t / documents with t near e) / log(documents / documents with e)

At 1 the term implies the value; at 0 it tells nothing.  Terms above a threshold
are removed wherever they stand, in every text, and values are generalised to their
kind.  All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.scratch import Scratch

#: Each kind's pattern and a cheap pattern that any match contains.  A match starts where
#: the last one ended or at the start of a run, which keeps scans of long runs linear.
PATTERNS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    "card": (r"(?:\G|(?<![0-9]))[0-9](?:[ -]?[0-9])++", r"[0-9](?:[ -]?[0-9]){12}"),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]"),
}
BYTE_NUMBER = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
WORD = r"\p{L}{3,}+"
CONTEXT_CHARS = 80


def spans(text: Column, pattern: str | Column) -> Column:
    """Non-overlapping matches from the left as structs of ``start``, ``end`` and ``value``, in characters."""
    between = F.split(text, pattern, -1)
    pairs = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, pattern if isinstance(pattern, Column) else F.lit(pattern), F.lit(0)).alias("value"))
    none = F.array().cast("array<struct<start: bigint, end: bigint, value: string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["value"])
        found = F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"), pair["value"].alias("value"))
        return F.when(pair["value"].isNull(), state).otherwise(
            F.struct(end.cast("long").alias("at"), F.concat(state["found"], F.array(found)).alias("found"))
        )

    first = F.struct(F.lit(0).cast("long").alias("at"), none.alias("found"))
    return F.aggregate(pairs, first, add, lambda state: state["found"])


def replaced(text: Column, cuts: Column) -> Column:
    """The text with each cut (``start``, ``end``, ``put``) replaced; without ``put``, blanked out at its full length.

    Cuts are in order, and what two share is cut once.
    """
    def cut(state: Column, c: Column) -> Column:
        start = F.greatest(c["start"], state["at"])
        gap = F.substring(text, (state["at"] + 1).cast("int"), (start - state["at"]).cast("int"))
        put = F.coalesce(c["put"], F.repeat(F.lit(" "), (c["end"] - start).cast("int")))
        return F.when(c["end"] <= state["at"], state).otherwise(F.struct(c["end"].alias("at"), F.concat(state["out"], gap, put).alias("out")))

    first = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(cuts, first, cut, lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.char_length(text))))
    return F.when(F.size(cuts) == 0, text).otherwise(rest)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    """The checks beyond the pattern: number ranges, digit counts and check digits."""
    if kind == "ip":
        return value.rlike(rf"^{BYTE_NUMBER}(?:\.{BYTE_NUMBER}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _typed(text: Column, kind: str) -> Column:
    pattern, hint = PATTERNS[kind]
    valid = F.filter(spans(text, pattern), lambda m: _valid(kind, m["value"]))
    named = F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), *[m[c].alias(c) for c in ("start", "end", "value")]))
    none = F.array().cast("array<struct<kind: string, start: bigint, end: bigint, value: string>>")
    return F.when(text.rlike(hint), named).otherwise(none)


def typed_spans(text: Column) -> Column:
    """All valid matches of every kind, by kind and then start, as structs with ``kind``."""
    return F.concat(*[_typed(text, kind) for kind in PATTERNS])


def _cuts(matches: Column, put: Callable[[Column], Column]) -> Column:
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), put(m).alias("put")))


def _near_values(typed: DataFrame) -> DataFrame:
    """``row``, ``value`` and ``term``, both as hashes: the words around each protected value."""
    each = typed.where(F.size("found") > 0).select("row", "rest", F.explode("found").alias("m"))
    low = F.greatest(F.col("m.start") - CONTEXT_CHARS, F.lit(0))
    around = F.substring("rest", (low + 1).cast("int"), (F.col("m.end") - low + CONTEXT_CHARS).cast("int"))
    near = each.select("row", F.xxhash64("m.value").alias("value"), F.explode(F.array_distinct(_words(around))).alias("term"))
    return near.select("row", "value", F.xxhash64("term").alias("term")).distinct()


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def disclosing_terms(typed: DataFrame, near: DataFrame, threshold: float, support: int, scratch: Scratch) -> DataFrame:
    """``row`` and ``word`` of every text with a word that gives some value away, from counts over all texts.

    ``near`` is a written table that is removed once it has been counted.
    """
    total = typed.agg(F.count(F.lit(1)).alias("total"))
    together = near.groupBy("value", "term").agg(F.count(F.lit(1)).alias("both")).where(F.col("both") >= support)
    with_value = near.groupBy("value").agg(F.countDistinct("row").alias("with_value"))
    near_any = near.groupBy("term").agg(F.countDistinct("row").alias("near_any"))

    def disclosure(with_term: str) -> Column:
        return 1 - F.log(F.col(with_term) / F.col("both")) / F.log((F.col("total") + 1) / F.col("with_value"))

    # At least as many texts have the term as have it near a value, so most words drop out here already.
    candidates = scratch.save(
        together.join(with_value, "value").join(near_any, "term").join(F.broadcast(total)).where(disclosure("near_any") >= threshold)
    )
    scratch.drop(near)
    words = typed.select("row", F.explode(F.array_distinct(_words(F.col("rest")))).alias("word")).withColumn("term", F.xxhash64("word"))
    held = scratch.save(words.join(candidates.select("term").distinct(), "term", "left_semi"))
    with_term = held.groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    telling = candidates.join(with_term, "term").where(disclosure("with_term") >= threshold).select("term").distinct()
    return held.join(telling, "term")


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                      support: int = 3) -> DataFrame:
    """Per row: id column, ``typed`` spans, ``terms`` spans and the ``sanitised`` text.

    ``typed`` holds structs of ``kind``, ``start``, ``end`` (characters, end exclusive) and
    ``value``.  ``terms`` holds the places of words that disclose a value of this or
    another text: seen near it in at least ``support`` rows, with a disclosure of at
    least ``threshold``.  In the sanitised text, values are replaced by their kind in
    angle brackets and such terms are removed.  Null texts count as empty; repeated
    rows count one by one; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    typed = scratch.save(texts.withColumn("found", typed_spans(F.col("text"))).withColumn("row", F.monotonically_increasing_id()))
    # Values give way to blanks, so that no word is found inside one and places stay the same.
    rest = replaced(F.col("text"), F.array_sort(_cuts(F.col("found"), lambda m: F.lit(None).cast("string"))))
    blanked = typed.withColumn("rest", rest)
    near = scratch.save(_near_values(blanked))
    terms = disclosing_terms(blanked, near, threshold, support, scratch).groupBy("row").agg(F.array_join(F.collect_set("word"), "|").alias("telling"))
    # Blanked out again after the join, so that each text is shuffled once.
    found = typed.join(terms, "row", "left").withColumn("rest", rest)
    # Words are letters alone, so they stand for themselves in a pattern.
    places = spans(F.col("rest"), F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), "telling", F.lit(r")(?!\p{L})")))
    none = F.array().cast("array<struct<start: bigint, end: bigint>>")
    found = found.withColumn("terms", F.when(F.col("telling").isNotNull(), F.transform(places, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))).otherwise(none))
    cuts = F.array_sort(F.concat(
        _cuts(F.col("found"), lambda m: F.concat(F.lit("<"), m["kind"], F.lit(">"))), _cuts(F.col("terms"), lambda m: F.lit(""))))
    return found.select(F.col("id").alias(id_col), F.col("found").alias("typed"), "terms", replaced(F.col("text"), cuts).alias("sanitised"))
