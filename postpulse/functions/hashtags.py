"""Hashtag parsing and normalisation.

The ``hashtags`` column holds a serialised list of tag records written as a
Python literal, e.g. ``[{'text': 'Veyra', 'indices': [12, 18]}]``.  Values in the
form that the export itself writes are read by native expressions.  The rest
(escapes, other key orders, damaged values) is read as data with
:func:`ast.literal_eval`, which never executes anything, in an Arrow-batched
pandas UDF.  :func:`with_tag_texts` sends only those rows to Python.

Normalisation folds each character found in a character-folding table to its
ASCII spelling and then lower-cases the tag.  The folding table is a small
dimension table, checked for size and embedded in the plan as ``translate``
and ``replace`` calls.
"""

from __future__ import annotations

import ast
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

MAX_FOLDS = 100_000
EMPTY_VALUES = ("None", "[]")

#: The usual list form: quoted texts without escapes or braces, then a pair of places.
QUOTED = r"""(?:'([^'\\{\x00-\x1f]*+)'|"([^"\\{\x00-\x1f]*+)")"""
PLACE = r"(?:0|[1-9][0-9]{0,8})"
RECORD = rf"\{{'text': {QUOTED}(?:, 'indices': \[{PLACE}, {PLACE}\])?+\}}"
USUAL_LIST = rf"^\[{RECORD}(?:, {RECORD})*+\]\z"
#: Longer values go to Python, since the pattern's depth grows with the number of tags.
MAX_USUAL_CHARS = 10_000


def parse_tag_texts(value: str | None) -> list[str] | None:
    """Tag texts of one serialised value; ``None`` when the value is damaged.

    Null, ``'None'``, ``'[]'`` and blank strings give an empty list.  A
    well-formed value is a list of records, or one record alone; every record
    is a dict with string keys and a string ``'text'``.
    """
    if value is None or value in EMPTY_VALUES or value.strip() == "":
        return []
    try:
        parsed = ast.literal_eval(value)
    except (ValueError, TypeError, SyntaxError, MemoryError, RecursionError):
        return None
    if isinstance(parsed, dict):
        parsed = [parsed]
    if not isinstance(parsed, list):
        return None
    texts = []
    for record in parsed:
        if not isinstance(record, dict) or not all(isinstance(k, str) for k in record):
            return None
        text = record.get("text")
        if not isinstance(text, str):
            return None
        try:
            # Escapes may spell one character as a surrogate pair; a lone half is damage.
            texts.append(text.encode("utf-16", "surrogatepass").decode("utf-16"))
        except UnicodeDecodeError:
            return None
    return texts


def parse_tag_batch(values: pd.Series) -> pd.Series:
    """Vectorised form of :func:`parse_tag_texts` for one Arrow batch."""
    return values.map(parse_tag_texts)


def _parse_tags_udf(values: Column) -> Column:
    return pandas_udf(parse_tag_batch, "array<string>")(values)


def _needs_parsing(hashtags: Column) -> Column:
    return hashtags.isNotNull() & ~hashtags.isin(*EMPTY_VALUES) & (F.trim(hashtags) != "")


def _needs_python(hashtags: Column) -> Column:
    """True for a value that is neither empty nor in the usual list form; never null."""
    usual = (F.char_length(hashtags) <= MAX_USUAL_CHARS) & hashtags.rlike(USUAL_LIST)
    return _needs_parsing(hashtags) & ~F.coalesce(usual, F.lit(False))


def _usual_tags(hashtags: Column) -> Column:
    """Tag texts of a value that is empty or in the usual list form."""
    single, double = (F.regexp_extract_all(hashtags, F.lit(r"\{'text': " + QUOTED), F.lit(group)) for group in (1, 2))
    texts = F.zip_with(single, double, lambda a, b: F.concat(a, b))
    return F.when(_needs_parsing(hashtags), texts).otherwise(F.array().cast("array<string>"))


def parsed_tags_or_null(hashtags: Column) -> Column:
    """Raw tag texts in list order; an empty array for empty values; null when damaged."""
    rest = _needs_python(hashtags)
    return F.when(rest, _parse_tags_udf(F.when(rest, hashtags))).otherwise(_usual_tags(hashtags))


def with_tag_texts(posts: DataFrame, out: str = "tags", hashtags_col: str = "hashtags") -> DataFrame:
    """Add the raw tag texts of each row, null when damaged.

    Rows in the usual form never leave the JVM; only the others reach Python.
    Both parts read ``posts``, so its filters and projections should be cheap to
    repeat or apply to one part only.
    """
    value = F.col(hashtags_col)
    usual = posts.where(~_needs_python(value)).withColumn(out, _usual_tags(value))
    rest = posts.where(_needs_python(value)).withColumn(out, _parse_tags_udf(value))
    return usual.union(rest)


def with_tag_sets(posts: DataFrame, folds: CharFolds, out: str = "tags", hashtags_col: str = "hashtags") -> DataFrame:
    """Add each row's set of normalised tags, sorted by code point; damaged values give none."""
    tagged = with_tag_texts(posts, out, hashtags_col)
    return tagged.withColumn(out, F.coalesce(_tag_set(F.col(out), folds), F.array().cast("array<string>")))


def parse_hashtags(hashtags: Column) -> Column:
    """Raw tag texts in list order, repeats kept; never null (damaged values give [])."""
    return F.coalesce(parsed_tags_or_null(hashtags), F.array().cast("array<string>"))


def is_malformed(hashtags: Column) -> Column:
    """True for a value that is present, not empty, and not a well-formed tag list."""
    return _needs_parsing(hashtags) & parsed_tags_or_null(hashtags).isNull()


@dataclass(frozen=True)
class CharFolds:
    """A character-folding table: single-character targets and longer ones."""

    single_from: str
    single_to: str
    multi: tuple[tuple[str, str], ...]

    def fold(self, text: Column) -> Column:
        """Replace every folded character by its ASCII spelling (possibly empty)."""
        out = F.translate(text, self.single_from, self.single_to)
        for ch, ascii_text in self.multi:
            out = F.replace(out, F.lit(ch), F.lit(ascii_text))
        return out

    def normalize(self, tag: Column) -> Column:
        """Fold, then lower-case."""
        return F.lower(self.fold(tag))


def load_char_folds(folds: DataFrame, ch_col: str = "ch", ascii_col: str = "ascii",
                    limit: int = MAX_FOLDS) -> CharFolds:
    """Read a folding table of checked size into a :class:`CharFolds`."""
    n = folds.count()
    if n > limit:
        raise ValueError(f"character-folding table has {n} rows; at most {limit} can be embedded")
    rows = folds.select(F.col(ch_col).alias("ch"), F.col(ascii_col).alias("a")).collect()
    one = sorted((r["ch"], r["a"]) for r in rows if len(r["a"]) == 1)
    none = sorted(r["ch"] for r in rows if len(r["a"]) == 0)
    multi = tuple(sorted((r["ch"], r["a"]) for r in rows if len(r["a"]) > 1))
    # translate() drops characters of `from` that have no counterpart in `to`,
    # so characters folded to nothing go last.
    return CharFolds(
        single_from="".join(c for c, _ in one) + "".join(none),
        single_to="".join(a for _, a in one),
        multi=multi,
    )


def extract_hashtags(hashtags: Column, folds: CharFolds) -> Column:
    """The set of normalised tags of each post, sorted by code point; never null."""
    return _tag_set(parse_hashtags(hashtags), folds)


def _tag_set(texts: Column, folds: CharFolds) -> Column:
    return F.array_sort(F.array_distinct(F.transform(texts, folds.normalize)))
