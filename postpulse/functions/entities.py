"""HTML character-reference decoding as a native Spark expression.

Decoding follows the HTML5 rules in one left-to-right pass, so ``&amp;lt;``
becomes ``&lt;`` and not ``<``.  The named references come from the Python
standard library (``html.entities.html5``), which is the HTML5 list, so the
table is built from that parameter rather than written out here.

The expression splits the text at candidate references, decodes each
candidate with built-in functions and a literal lookup map, and joins the
pieces back together.  It is only evaluated for strings that contain ``&``.
"""

from __future__ import annotations

from functools import lru_cache
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.literals import literal_string_map

# A candidate reference: decimal, hexadecimal or named, with an optional ';'.
# The character class for names is the one the HTML5 tokenizer stops at.
REFERENCE = r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)"

REPLACEMENT_CHAR = "�"


# Lookup tables are single string literals "\x01name\x02value\x01...": the
# separators never occur in reference names or values, and a string keeps
# the plan (and every plan description Spark retains) small.
_ROW, _COL = "\x01", "\x02"


@lru_cache(maxsize=2)
def _packed(legacy_only: bool) -> str:
    names = sorted(n for n in html5 if not (legacy_only and n.endswith(";")))
    return _ROW + _ROW.join(f"{n}{_COL}{html5[n]}" for n in names) + _ROW


def _lookup(packed: str, key: Column) -> Column:
    """The value stored for ``key`` in a packed table, or null."""
    table = F.lit(packed)
    probe = F.concat(F.lit(_ROW), key, F.lit(_COL))
    at = F.call_function("instr", table, probe)
    start = at + F.length(probe)
    end = F.call_function("locate", F.lit(_ROW), table, start)
    value = F.call_function("substring", table, start, end - start)
    return F.when((key != "") & (at > 0), value)


@lru_cache(maxsize=1)
def _legacy_prefix_pattern() -> str:
    # Names that HTML5 also accepts without a trailing ';'.  A longer name
    # must be tried first, so the alternation is ordered by length.
    legacy = sorted((n for n in html5 if not n.endswith(";")), key=lambda n: (-len(n), n))
    return "^(" + "|".join(legacy) + ")"


def _c1_controls() -> Column:
    return literal_string_map({str(k): v for k, v in _numeric_overrides().items()})


def _numeric_overrides() -> dict[int, str]:
    # References to 0x80-0x9F are read as windows-1252 bytes, as browsers do;
    # bytes that windows-1252 leaves undefined map to themselves.  0x00 and
    # 0x0D have their own fixed replacements.
    pairs = {0x00: REPLACEMENT_CHAR, 0x0D: "\r"}
    for n in range(0x80, 0xA0):
        try:
            pairs[n] = bytes([n]).decode("cp1252")
        except UnicodeDecodeError:
            pairs[n] = chr(n)
    return pairs


def _code_point_char(num: Column) -> Column:
    """The character for code point ``num`` under the HTML5 numeric rules."""
    is_noncharacter = (
        num.between(0x1, 0x8)
        | num.between(0xE, 0x1F)
        | num.between(0x7F, 0x9F)
        | num.between(0xFDD0, 0xFDEF)
        | (num == 0xB)
        | (F.pmod(num, F.lit(0x10000)) >= 0xFFFE)
    )
    as_char = F.decode(F.unhex(F.lpad(F.hex(num), 8, "0")), "UTF-32")
    override = _c1_controls()[num.cast("string")]
    return (
        F.when(override.isNotNull(), override)
        .when(num.between(0xD800, 0xDFFF) | (num > 0x10FFFF), F.lit(REPLACEMENT_CHAR))
        .when(is_noncharacter, F.lit(""))
        .otherwise(as_char)
    )


def _decode_reference(ref: Column) -> Column:
    """Decode one matched candidate such as ``&amp;``, ``&#39;`` or ``&#x41;``."""
    body = F.substr(ref, F.lit(2))
    digits_dec = F.ltrim(F.regexp_replace(body, r"^#|;$", ""), F.lit("0"))
    digits_hex = F.ltrim(F.regexp_replace(body, r"^#[xX]|;$", ""), F.lit("0"))
    num_dec = F.when(F.length(digits_dec) > 7, F.lit(0x110000)).otherwise(
        F.coalesce(digits_dec.try_cast("int"), F.lit(0))
    )
    num_hex = F.when(F.length(digits_hex) > 6, F.lit(0x110000)).otherwise(
        F.coalesce(F.conv(F.when(digits_hex == "", "0").otherwise(digits_hex), 16, 10).try_cast("int"), F.lit(0))
    )
    prefix = F.regexp_extract(body, _legacy_prefix_pattern(), 1)
    named = F.coalesce(
        _lookup(_packed(False), body),
        F.concat(_lookup(_packed(True), prefix), F.substr(body, F.length(prefix) + 1)),
        ref,
    )
    return (
        F.when(body.rlike("^#[xX]"), _code_point_char(num_hex))
        .when(body.startswith("#"), _code_point_char(num_dec))
        .otherwise(named)
    )


# Frequent references, decoded by plain replacement when a text holds no
# other reference.  Values are the HTML5 meanings; "amp" must come last.
COMMON_REFERENCES = {
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "apos": "'",
    "#39": "'",
    "nbsp": "\u00a0",
    "copy": "\u00a9",
    "middot": "\u00b7",
    "amp": "&",
}

# An '&' that starts anything but a frequent reference.  An '&' followed by
# white space, '<', '&', ';' or the end of the text can never start one.
_OTHER_AMPERSAND = (
    "&(?!(?:" + "|".join(COMMON_REFERENCES) + r");|[\t\n\f <&;]|$)"
)


def _decode_common(text: Column) -> Column:
    # Each '&' of such a text starts a frequent reference or none at all.
    # Replacing '&amp;' last means no replacement can create a reference that
    # a later one would decode, so the chain equals one left-to-right pass.
    out = text
    for name, value in COMMON_REFERENCES.items():
        out = F.replace(out, F.lit(f"&{name};"), F.lit(value))
    return out


def _decode_general(text: Column) -> Column:
    pieces = F.split(text, REFERENCE, -1)
    refs = F.regexp_extract_all(text, F.lit(REFERENCE), 0)
    decoded = F.transform(refs, _decode_reference)
    joined = F.array_join(
        F.zip_with(pieces, F.concat(decoded, F.array(F.lit(""))), lambda p, r: F.concat(p, r)), ""
    )
    return joined


def decode_entities(text: Column) -> Column:
    """Replace HTML character references with the characters they stand for.

    Text that is not a reference, such as a lone ``&``, is kept.  Null stays null.
    Texts without ``&`` are returned as they are, texts with only frequent
    references are decoded by replacement, and the rest by the general decoder.
    """
    return (
        F.when(F.instr(text, "&") == 0, text)
        .when(~text.rlike(_OTHER_AMPERSAND), _decode_common(text))
        .otherwise(_decode_general(text))
    )
