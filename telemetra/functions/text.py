"""Rendering values and records as text.

Doubles print as Java prints them: the shortest decimal that reads back the
same, with at least one fractional digit (``24.0``), in scientific form
(``1.0E7``, ``1.0E-4``) below 10^-3 or from 10^7 in magnitude, and ``NaN``,
``Infinity`` spelled out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: From this many significant digits, the JVM's own rendering may not be the
#: shortest one, so the value is searched digit by digit instead.
_LONG_DIGITS = 16


def _significant_digits(text: Column) -> Column:
    mantissa = F.regexp_extract(text, r"^-?([0-9.]+)", 1)
    return F.length(F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), "^0+", ""))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (keeps expression trees small)."""
    return F.get(F.transform(F.array(value), body), 0)


def _shortest_scientific(x: Column) -> Column:
    """The first of 1..17 significant digits that reads back as ``x``, as ``d.dddE+nn``.

    One ``printf`` inside a lambda over the precisions keeps the generated
    code small; the search only runs for the rare values that need it.
    """
    texts = F.transform(F.sequence(F.lit(0), F.lit(16)),
                        lambda p: F.printf(F.concat(F.lit("%."), p.cast("string"), F.lit("E")), x))
    return F.get(F.filter(texts, lambda t: t.cast("double") == x), 0)


def _java_layout(sci: Column) -> Column:
    """Lay out a shortest ``-d.dddE+nn`` as Java's double text."""
    def from_parts(sign: Column, digits: Column, exp: Column) -> Column:
        ndig = F.length(digits)
        rest = F.when(ndig > 1, F.substr(digits, F.lit(2), F.lit(1000))).otherwise(F.lit("0"))
        scientific = F.concat(sign, F.substr(digits, F.lit(1), F.lit(1)), F.lit("."), rest,
                              F.lit("E"), exp.cast("string"))
        whole = F.rpad(F.substr(digits, F.lit(1), exp + 1), exp + 1, F.lit("0"))
        frac = F.when(ndig > exp + 1, F.substr(digits, exp + 2, F.lit(1000))).otherwise(F.lit("0"))
        large = F.concat(sign, whole, F.lit("."), frac)
        small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
        return (F.when((exp >= 0) & (exp < 7), large)
                 .when((exp < 0) & (exp >= -3), small)
                 .otherwise(scientific))

    def split(text: Column) -> Column:
        sign = F.regexp_extract(text, r"^(-?)", 1)
        digits = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)E", 1), r"\.", "")
        exp = F.regexp_extract(text, r"E([+-]?[0-9]+)$", 1).cast("int")
        return _let(digits, lambda d: from_parts(sign, d, exp))

    return _let(sci, split)


#: Doubles nearer to zero than this have fewer significant digits.
_SMALLEST_NORMAL = 2.2250738585072014e-308


def java_double_text(x: Column) -> Column:
    """A double as Java's shortest text; null stays null.

    The JVM's own rendering is used as it is unless it has 16 or more
    significant digits, where it may not be the shortest; only those rare
    values take the digit-by-digit search, and so do subnormal ones, which the
    JVM may print with more digits than they have. A length test screens the
    digit count, so ordinary values cost no regular expression.
    """
    cast = x.cast("string")
    return (F.when(x.isNull(), F.lit(None).cast("string"))
             .when(F.isnan(x) | (F.abs(x) == float("inf")), cast)
             .when((x != 0) & (F.abs(x) < _SMALLEST_NORMAL), _java_layout(_shortest_scientific(x)))
             .when((F.length(cast) > _LONG_DIGITS) & (_significant_digits(cast) >= _LONG_DIGITS),
                   _java_layout(_shortest_scientific(x)))
             .otherwise(cast))


def record_text(id_col: Column, ts_col: Column, temp_col: Column) -> Column:
    """``Sensor(id=.., timestamp=.., temperature=..)`` with nulls printed as ``null``."""
    return F.concat(
        F.lit("Sensor(id="), F.coalesce(id_col, F.lit("null")),
        F.lit(", timestamp="), F.coalesce(ts_col.cast("string"), F.lit("null")),
        F.lit(", temperature="), F.coalesce(java_double_text(temp_col), F.lit("null")),
        F.lit(")"))


def tuple_text(*parts: Column) -> Column:
    """``(a,b,c)`` from parts already rendered as text."""
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def named_fields(fields: Sequence[tuple[str, Column, bool]], delimiter: str | Column,
                 quote_strings: bool = False, allow_null: bool = False) -> Column:
    """Records as ``name:value`` pairs joined by ``delimiter``, in the given order.

    ``fields`` holds ``(name, text, is_string)`` with each value already
    rendered as text (null for a null value). With ``quote_strings`` a string
    pair is wrapped whole: ``"id:1"``. A null is an error naming its position
    unless ``allow_null``, in which case its slot stays empty and unlabelled.
    No escaping is done.
    """
    delim = F.lit(delimiter) if isinstance(delimiter, str) else delimiter
    pairs = []
    for position, (name, text, is_string) in enumerate(fields):
        pair = F.concat(F.lit(f"{name}:"), text)
        if quote_strings and is_string:
            pair = F.concat(F.lit('"'), pair, F.lit('"'))
        if allow_null:
            pair = F.coalesce(pair, F.lit(""))
        else:
            pair = F.when(text.isNull(), F.raise_error(
                F.lit(f"null value in field at position {position} ({name})"))).otherwise(pair)
        pairs.append(pair)
    out = pairs[0]
    for pair in pairs[1:]:
        out = F.concat(out, delim, pair)
    return out


def reading_fields(id_col: Column, ts_col: Column, temp_col: Column,
                   order: Sequence[str] = ("temperature", "timestamp", "id")):
    """The reading's exported fields in ``order``, for :func:`named_fields`."""
    by_name = {
        "id": ("id", id_col, True),
        "timestamp": ("timestamp", ts_col.cast("string"), False),
        "temperature": ("temperature", java_double_text(temp_col), False),
    }
    return [by_name[name] for name in order]
