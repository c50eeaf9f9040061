"""Expressions that turn one raw landed JSON line into an event row.

A line is *loadable* when it parses as exactly one JSON object (white
space, a trailing carriage return included, may surround it) and no two
of its keys are equal ignoring case.  Otherwise it gets the first reason
that applies, in this order: ``blank``, ``not_json``, ``not_object``,
``duplicate_key``.  Keys map to columns ignoring case; a JSON string gives
its text unchanged, JSON null or a missing key gives null, and any other
value gives its JSON text.  Missing keys, nulls and extra keys never make
a line unloadable.

All of it is built from Spark's JSON functions, which return null rather
than fail on a bad line, so one malformed line never stops a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import EVENT_COLUMNS

# JSON keys of a raw event in the generator's spelling, in line order.
GENERATOR_KEYS = [
    "location",
    "sessionId",
    "userID",
    "action",
    "url",
    "logTime",
    "payment_method",
    "logDate",
]

# Column each generator key loads into.
KEY_TO_COLUMN = {k: k.lower() for k in GENERATOR_KEYS}

REASONS = ["blank", "not_json", "not_object", "duplicate_key"]

# How deep a value may be nested for its own text to be kept; deeper ones are
# written anew by Spark, which drops blanks and shortens numbers.
TEXT_DEPTH = 32

# No quantifier here gives anything back, so long lines need no deep stack.
_STRING = r'"(?:[^"\\]++|\\.)*+"'


def _nested(depth: int) -> str:
    inner = f"|{_nested(depth - 1)}" if depth > 1 else ""
    return rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING}{inner})*+[\]}}]'


# A key of the outermost object with its value; the value is the only group.
_MEMBER = rf'{_STRING}\s*+:\s*+({_STRING}|{_nested(TEXT_DEPTH)}|[^\s",\[\]{{}}]++)'

# Found in every line with a value that Spark's JSON reader writes anew.
_REWRITTEN = r'"\s*+:\s*+(?:[\[{]|-0|-?[0-9]++[.eE])'

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowComments": "false",
    "mode": "PERMISSIVE",
}


def _is_blank(line: Column) -> Column:
    return F.coalesce(line.rlike(r"^\s*$"), F.lit(True))


def _has_case_duplicate(keys: Column) -> Column:
    return F.size(F.array_distinct(F.transform(keys, lambda k: F.lower(k)))) < F.size(keys)


def value_count(text: Column) -> Column:
    """JSON values in the text (1 for one value, null when it is not JSON).

    Both wrappings are needed: text such as ``{}],[{}`` closes the array, and
    then leaves the object that is opened around it unfinished.
    """
    alone = F.json_object_keys(F.concat(F.lit('{"x":'), text, F.lit("}")))
    return F.when(F.size(alone) == 1, F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))))


def _reason(text: Column, values: Column, keys: Column, raw: Column) -> Column:
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT_JSON)
    return (
        F.when(_is_blank(text), F.lit("blank"))
        .when(keys.isNull() & listed.isNull(), F.lit("not_json"))
        .when(values.isNull() | (values != 1) | raw.isNull() & keys.isNotNull(), F.lit("not_json"))
        .when(keys.isNull(), F.lit("not_object"))
        .when(_has_case_duplicate(keys), F.lit("duplicate_key"))
    )


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns computed exactly once per row.

    A one-row generator is a boundary Catalyst does not inline through, so
    a later filter or projection on these columns reuses the computed
    values instead of repeating the JSON reads.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def with_parsed(lines: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``reason``, ``raw`` and ``fields`` to a DataFrame of landed lines.

    ``reason`` is null for a loadable line; ``raw`` is the object as a
    string map with its original keys (exact duplicate keys collapse);
    ``fields`` is that map with lower-cased keys, null unless the line is
    loadable.

    Three single-pass JSON reads do the work.  The line wrapped in ``[`` and
    ``]`` is counted with ``json_array_length``: exactly one value means
    valid JSON with nothing after it.  ``json_object_keys`` lists the
    top-level keys of an object, exact duplicates included, and is null for
    anything else.  ``from_json`` with strict options yields the values.
    Where it would write a number or a nested value anew, the text is taken
    from the line instead.
    """
    text = F.col(line)
    read = _once(
        lines,
        _values=value_count(text),
        _keys=F.json_object_keys(text),
        raw=F.from_json(text, "map<string,string>", _STRICT_JSON),
        _texts=F.when(text.rlike(_REWRITTEN), F.regexp_extract_all(text, F.lit(_MEMBER), F.lit(1))),
    )
    judged = _once(read, reason=_reason(text, F.col("_values"), F.col("_keys"), F.col("raw")))
    loadable = F.col("reason").isNull()
    own_text = F.zip_with("_keys", "_texts", lambda k, v: F.when(v.rlike('^["n]'), F.col("raw")[k]).otherwise(v))
    fields = F.when(
        loadable & (F.size("_texts") == F.size("_keys")),
        F.map_from_arrays(F.transform("_keys", lambda k: F.lower(k)), own_text),
    ).when(loadable, F.transform_keys("raw", lambda k, _v: F.lower(k)))
    return judged.withColumn("fields", fields).drop("_values", "_keys", "_texts")


def field(name: str, fields: str | Column = "fields") -> Column:
    """The value of column ``name`` (lower-case) from a parsed line's map."""
    m = F.col(fields) if isinstance(fields, str) else fields
    return m.getItem(name).alias(name)


def event_columns(fields: str | Column = "fields") -> list[Column]:
    """The eight event columns, in table order, from a parsed line's map."""
    return [field(c, fields) for c in EVENT_COLUMNS]
