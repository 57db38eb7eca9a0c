"""Cleaning of post text as composable ``Column -> Column`` expressions.

Every step is a built-in Spark expression (regular expressions, string
functions and the native entity decoder), so the whole cleaning runs inside
the JVM and stays within whole-stage code generation where Spark allows.
The steps and their order are those of the ingest job:

1. a null text becomes the string ``None``;
2. links are removed (:func:`strip_urls`);
3. HTML character references are decoded (:func:`decode_entities`);
4. markup is removed and references decoded once more (:func:`strip_markup`);
5. emoji of the common emoji blocks are removed (:func:`strip_emoji`);
6. every run of other characters becomes one space (:func:`strip_symbols`).

Nothing is trimmed and the case is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.binding import once
from postpulse.functions.entities import decode_entities

__all__ = [
    "URL_PATTERN",
    "MARKUP_PATTERN",
    "EMOJI_PATTERN",
    "SYMBOLS_PATTERN",
    "strip_urls",
    "decode_entities",
    "strip_markup",
    "strip_emoji",
    "collapse_spaces",
    "strip_symbols",
    "clean_text",
    "with_clean_text",
    "with_markup_stripped",
]

# A link: optional lower-case http/https scheme, '://', then the longest run
# of word characters and . / ? = & % that ends on a word character.
URL_PATTERN = r"(?:https?)?://[\p{L}\p{N}_./?=&%]*[\p{L}\p{N}_]"

# Comments, script and style elements with their content, and any tag: '<'
# followed by a letter, '/' or '!' up to the next '>'.  Case-insensitive and
# across line breaks.
MARKUP_PATTERN = (
    r"(?is)<!--.*?-->"
    r"|<script\b.*?</script\s*>"
    r"|<style\b.*?</style\s*>"
    r"|<[a-z/!][^>]*>"
)

# Flag letters, symbols and pictographs, emoticons, transport and map symbols.
EMOJI_PATTERN = r"[\x{1F1E0}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}]"

# Anything other than ASCII letters, digits and ? ! . ,
SYMBOLS_PATTERN = r"[^a-zA-Z0-9?!.,]+"


def strip_urls(text: Column) -> Column:
    """Delete links, including the partial matches of the ingest cleaning."""
    return F.regexp_replace(text, URL_PATTERN, "")


def strip_markup(text: Column) -> Column:
    """Remove comments, script and style elements and tags; then decode entities once."""
    return decode_entities(F.regexp_replace(text, MARKUP_PATTERN, ""))


def strip_emoji(text: Column) -> Column:
    """Delete emoji of the common emoji blocks, joining the text on either side."""
    return F.regexp_replace(text, EMOJI_PATTERN, "")


def collapse_spaces(text: Column) -> Column:
    """Collapse runs of U+0020 spaces into one space; other white space is kept."""
    return F.regexp_replace(text, " {2,}", " ")


def strip_symbols(text: Column) -> Column:
    """Replace each run of characters outside ASCII letters, digits and ?!., with one space."""
    return F.regexp_replace(text, SYMBOLS_PATTERN, " ")


def clean_text(text: Column, null_as: str | None = "None") -> Column:
    """The full ingest cleaning of a text column.

    ``null_as`` is the string a null text is cleaned as (``"None"`` by default,
    the way the ingest job has always treated missing text); pass ``None`` to
    keep nulls.  Space collapsing is not a separate step because
    :func:`strip_symbols` already turns every run of spaces into one.
    """
    start = text if null_as is None else F.coalesce(text, F.lit(null_as))
    return strip_symbols(strip_emoji(strip_markup(decode_entities(strip_urls(start)))))


# Staged forms -------------------------------------------------------------
#
# The entity decoder reads its input several times (a test for '&', a test
# for rare references, and the decoding itself).  Nesting the steps as one
# expression would copy each inner step into every one of those reads, so
# the DataFrame forms below bind each step's input once.


def with_markup_stripped(df: DataFrame, text_col: str, out_col: str, decode_first: bool = False) -> DataFrame:
    """Add ``out_col``: :func:`strip_markup` of ``text_col`` (optionally decoding entities first)."""
    tmp = f"_{out_col}_stage"
    src = text_col
    if decode_first:
        df = df.withColumn(tmp, once(F.col(src), decode_entities))
        src = tmp
    df = df.withColumn(tmp, F.regexp_replace(F.col(src), MARKUP_PATTERN, ""))
    return df.withColumn(out_col, once(F.col(tmp), decode_entities)).drop(tmp)


def with_clean_text(df: DataFrame, text_col: str = "text", out_col: str = "clean",
                    null_as: str | None = "None") -> DataFrame:
    """Add ``out_col``: the full ingest cleaning of ``text_col`` (see :func:`clean_text`)."""
    tmp = f"_{out_col}_stage"
    start = F.col(text_col) if null_as is None else F.coalesce(F.col(text_col), F.lit(null_as))
    df = df.withColumn(tmp, strip_urls(start))
    df = with_markup_stripped(df, tmp, tmp, decode_first=True)
    return df.withColumn(out_col, strip_symbols(strip_emoji(F.col(tmp)))).drop(tmp)
