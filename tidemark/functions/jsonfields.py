"""Reading fields of JSON-object text lines without a Python UDF.

A line counts as one JSON object when it begins with ``{``, ends with ``}`` and parses as a
whole, JSON white space aside.  If a key is repeated, its last value counts.  Each line is parsed once whatever the number of
fields, and values keep their JSON types as ``VARIANT``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITE_SPACE = " \t\r\n"
_STRICT = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_unreadable"}
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for empty or white-space-only text (Unicode white space)."""
    return _as_col(c).rlike(r"(?U)^\s*$")


def _is_one_value(c: Column) -> Column:
    """True if nothing but white space follows the first JSON value.

    Parsers ignore what follows it.  So the line becomes the first element of an array that must have
    exactly one more.
    """
    return F.json_array_length(F.concat(F.lit("["), c, F.lit(",0]"))) == 2


def _last_of_each_key(fields: Column) -> Column:
    keys, entries = F.map_keys(fields), F.map_entries(fields)
    last = F.transform(F.array_distinct(keys), lambda key: F.element_at(F.filter(entries, lambda e: e["key"] == key), -1))
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), fields).otherwise(F.map_from_entries(last))


def parse_object(c: Column | str, fields: Sequence[str] | None = None) -> Column:
    """The fields of a JSON-object line, null for anything else.

    With ``fields``, a struct of these alone; without, a map of all.  In a map, a nested object that
    repeats a key makes the line unreadable unless ``spark.sql.variant.allowDuplicateKeys`` is set.
    """
    c = _as_col(c)
    text = F.btrim(c, F.lit(_WHITE_SPACE))
    is_object = text.startswith("{") & text.endswith("}") & _is_one_value(c)
    if fields is None:
        return F.when(is_object, _last_of_each_key(F.from_json(c, "map<string,variant>", _STRICT)))
    schema = ", ".join(f"`{f}` variant" for f in fields)
    parsed = F.array(F.from_json(c, f"{schema}, _unreadable string", _STRICT))
    return F.when(is_object, F.transform(parsed, lambda row: F.when(row["_unreadable"].isNull(), row))[0])


def field_text(v: Column, name: str) -> Column:
    """A field as text: strings as written, numbers as their decimal text."""
    return F.try_variant_get(v[name], "$", "string")


def _field_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(v[name])


def field_string(v: Column, name: str) -> Column:
    """A field only when it is a JSON string, else null."""
    return F.when(_field_type(v, name) == "STRING", field_text(v, name))


def field_int(v: Column, name: str) -> Column:
    """A field as an integer when written as an integer number or as a string of digits, else null."""
    kind = _field_type(v, name)
    digits = kind.eqNullSafe(F.lit("STRING")) & field_text(v, name).rlike(r"^[0-9]+\z")
    return F.when(kind.isin(*_INTEGER_TYPES) | digits, F.try_variant_get(v[name], "$", "int"))


def field_integer_number(v: Column, name: str) -> Column:
    """A field as a long only when it is an integer JSON number ('-' or text give null)."""
    return F.when(_field_type(v, name).isin(*_INTEGER_TYPES), F.try_variant_get(v[name], "$", "bigint"))


def map_value(fields: Column, name: str, kind: str) -> Column:
    """One value of a map of fields as type ``kind``, or as JSON text for ``json``; null where it does not fit."""
    value = fields[name]
    return F.to_json(value) if kind == "json" else F.try_variant_get(value, "$", kind)
