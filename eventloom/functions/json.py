"""Column functions over JSON text parsed into Spark's variant type.

A raw line is parsed once (``parse_line``) and every field is read from the
variant value.  ``node`` returns SQL NULL for an absent path and a variant
null for an explicit JSON null, so presence, nullness and type can be told
apart without parsing the text again.  All functions are built-in
expressions, so they run inside whole-stage code generation.  Type tests
read the value's JSON text or probe it with a cast that copies nothing,
rather than computing its schema, which would walk a whole payload.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+\z"
BLANK_TEXT = r"^\s*$"


def parse_line(line: Column) -> Column:
    """Parse JSON text into a variant; NULL when the text is not JSON."""
    return F.try_parse_json(line)


def is_single_json_value(line: Column) -> Column:
    """True when the text holds exactly one JSON value, surrounding white space allowed.

    The variant parser stops after the first value and ignores what follows it,
    so the text is also read as the first and as the last element of a two-element
    array: any trailing content breaks one of them or changes its length.
    """
    first = F.json_array_length(F.concat(F.lit("["), line, F.lit(",0]"))) == 2
    last = F.json_array_length(F.concat(F.lit("[0,"), line, F.lit("]"))) == 2
    return F.coalesce(first & last, F.lit(False))


def node(v: Column | str, path: str) -> Column:
    """The variant at ``path`` (``$.a.b``); SQL NULL when absent or the parent is not an object."""
    return F.try_variant_get(v, path, "variant")


def is_present(n: Column) -> Column:
    """The key exists and its value is not JSON null."""
    return n.isNotNull() & ~F.is_variant_null(n)


def exists(n: Column) -> Column:
    """The key exists; an explicit JSON null counts as existing."""
    return n.isNotNull()


def is_object(n: Column) -> Column:
    """The value is a JSON object (``{}`` included).

    Casting to a struct of one probe field succeeds exactly for objects and
    copies nothing, unlike a cast to a map or a schema computation.
    """
    return F.try_variant_get(n, "$", "struct<`__probe`: variant>").isNotNull()


def json_text(n: Column) -> Column:
    """The value as JSON text (``"a"`` for strings, ``null`` for JSON null); NULL when absent."""
    return F.to_json(n)


def _is_string(n: Column) -> Column:
    return json_text(n).startswith('"')


def is_container(n: Column) -> Column:
    j = json_text(n)
    return j.startswith("{") | j.startswith("[")


def as_text(n: Column) -> Column:
    """Strings as they are, other scalars as their JSON text; NULL for null, objects and arrays."""
    j = json_text(n)
    return F.when(j.startswith('"'), F.try_variant_get(n, "$", "string")).when(
        ~(j.startswith("{") | j.startswith("[") | (j == "null")), j
    )


def as_string(n: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(_is_string(n), F.try_variant_get(n, "$", "string"))


def as_long(n: Column) -> Column:
    """A JSON integer, or a string of an optional minus sign and digits, as BIGINT; else NULL.

    Looking at the number's own type keeps 1.5 and 1.0 out and keeps
    integers beyond 64 bits from wrapping; objects and arrays never match.
    """
    whole = F.when(F.schema_of_variant(n) == "BIGINT", json_text(n))  # 1.0 has a decimal type, though its text is 1
    text = F.when(_is_string(n), F.try_variant_get(n, "$", "string")).otherwise(whole)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def as_boolean(n: Column) -> Column:
    """A JSON true or false, else NULL (the string "true" is not a boolean)."""
    j = json_text(n)
    return F.when(j == "true", F.lit(True)).when(j == "false", F.lit(False))


def is_blank_or_missing(n: Column) -> Column:
    """Absent, JSON null, or a string of only white space (tabs included)."""
    blank_string = _is_string(n) & F.try_variant_get(n, "$", "string").rlike(BLANK_TEXT)
    return ~F.coalesce(is_present(n), F.lit(False)) | F.coalesce(blank_string, F.lit(False))


def as_json_text(n: Column) -> Column:
    """The value serialised as JSON text; NULL when absent or JSON null."""
    return F.when(is_present(n), F.to_json(n))


def object_keys(n: Column) -> Column:
    """Keys of a JSON object, NULL when the value is not an object."""
    return F.map_keys(F.try_variant_get(n, "$", "map<string,variant>"))


def value_type_name(n: Column) -> Column:
    """JSON type name of a value: array, boolean, null, number, object or string."""
    j = json_text(n)
    return (
        F.when(is_object(n), "object")
        .when(j.startswith("["), "array")
        .when(j.startswith('"'), "string")
        .when(j.isin("true", "false"), "boolean")
        .when(j == "null", "null")
        .otherwise("number")
    )


def fence(df):
    """Materialise computed columns so that later filters read them instead of repeating their expressions.

    The optimizer pushes a filter below the projection that computes the
    columns it tests and substitutes their expressions, which repeats the
    expensive JSON work inside the filter.  A one-row generator per input row
    cannot be filtered through, so each expression runs once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
