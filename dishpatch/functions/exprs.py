"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so that they stay in
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from dishpatch.functions.json_check import json_is_valid

#: Regex for a tracking tag with a non-empty body; callers decide on case.
TRACKING_TAG = "<trackingNumber>[^<]+</trackingNumber>"


def _without_marks(letter: str) -> str:
    """The letter's canonical decomposition, less its accent marks."""
    return "".join(c for c in unicodedata.normalize("NFD", letter) if unicodedata.category(c) != "Mn")


#: Every accented letter of the basic plane that is one plain letter plus marks, and
#: the plain letters, position by position.
_FOLDED = {c: plain for c in map(chr, range(0xC0, 0xD800)) if len(plain := _without_marks(c)) == 1 and plain != c}
ACCENTED, PLAIN = "".join(_FOLDED), "".join(_FOLDED.values())

#: Collation under which text compares ignoring case and accents.
CI_AI = "UNICODE_CI_AI"


def norm(c: Column | str) -> Column:
    """Trimmed, lower-cased text, for enum-like columns."""
    return F.lower(F.trim(_col(c)))


def is_status(c: Column | str, word: str) -> Column:
    """True when a status equals ``word`` after trimming, ignoring case."""
    return norm(c) == F.lit(word)


def fold_key(c: Column | str) -> Column:
    """Lower-cased text with accents removed, be they part of a letter or marks
    of their own (spaces kept)."""
    return F.lower(F.regexp_replace(F.translate(_col(c), ACCENTED, PLAIN), r"\p{Mn}+", ""))


def whole_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end))


def has_tracking(label: Column | str) -> Column:
    """1 when the label carries a non-empty tracking tag in any case, else 0."""
    return F.coalesce(
        F.regexp_like(_col(label), F.lit("(?i)" + TRACKING_TAG)), F.lit(False)
    ).cast("int")


def tracking_number(label: Column | str) -> Column:
    """Body of the first case-sensitive tracking tag, or NULL."""
    return F.nullif(
        F.regexp_extract(_col(label), "<trackingNumber>([^<]+)</trackingNumber>", 1), F.lit(""))


def json_doc(c: Column | str) -> Column:
    """The text parsed as a VARIANT, NULL unless it is exactly one JSON document."""
    return F.when(json_is_valid(_col(c)), F.try_parse_json(_col(c)))


def json_type(v: Column) -> Column:
    """Type name of a VARIANT value, e.g. 'OBJECT<...>', 'STRING', 'BOOLEAN'."""
    return F.schema_of_variant(v)


def json_text_at(c: Column | str, path: str) -> Column:
    """Value at ``path`` as text: a string's content, other scalars and
    containers as JSON text; NULL when absent, JSON null or unparsable."""
    return F.try_variant_get(json_doc(c), path, "string")


def json_string_at(c: Column | str, path: str) -> Column:
    """Value at ``path`` only when it is a JSON string, else NULL."""
    v = F.try_variant_get(json_doc(c), path, "variant")
    return F.when(json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def json_bool_int_at(c: Column | str, path: str) -> Column:
    """1/0 when the value at ``path`` is JSON true/false, else NULL."""
    v = F.try_variant_get(json_doc(c), path, "variant")
    return F.when(json_type(v) == "BOOLEAN",
                  F.try_variant_get(v, "$", "boolean").cast("int"))


def json_length_at(c: Column | str, path: str) -> Column:
    """Elements of an array, keys of an object, 1 for any other value
    (JSON null included); NULL when absent or unparsable."""
    v = F.try_variant_get(json_doc(c), path, "variant")
    t = json_type(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("int"))
        .when(t.startswith("ARRAY"), F.array_size(F.try_variant_get(v, "$", "array<variant>")))
        .when(t.startswith("OBJECT"),
              F.size(F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))))
        .otherwise(F.lit(1))
        .cast("int")
    )


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals,
    computed exactly in integer arithmetic and returned as a decimal.

    ``num`` and ``den`` must be integral; NULL when ``den`` is 0 or NULL.
    """
    scale = 10 ** places
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    x = F.abs(n) * F.lit(2 * scale) + d
    y = d * F.lit(2)
    q = ((x - F.pmod(x, y)) / y).cast("decimal(38,0)")
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, signed / F.lit(scale).cast("decimal(38,0)")) \
        .cast(f"decimal(38,{places})")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
