"""Schemaless JSON access through Spark's VARIANT type.

The rule detector and the index read records without a schema: a key may be
absent, hold JSON null, or hold a value of the wrong type, and each case means
something different. ``try_parse_json`` gives strict JSON (a bare ``NaN``
token, a cut-off text or a duplicate key is not valid), and ``try_variant_get``
with the ``variant`` type tells an absent key (SQL NULL) from a present JSON
null (a variant null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.frames import add_columns

KIND_ABSENT = "absent"
KIND_NULL = "null"
KIND_STRING = "string"
KIND_NUMBER = "number"
KIND_BOOLEAN = "boolean"
KIND_ARRAY = "array"
KIND_OBJECT = "object"


def parse_json_object(text: Column) -> Column:
    """The text as a variant when it is exactly one JSON object, else null."""
    v = F.try_parse_json(text)
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def member(obj: Column, key: str) -> Column:
    """The member ``key`` of a variant object: null when absent, variant null when JSON null."""
    return F.try_variant_get(obj, "$['" + key.replace("'", "\\'") + "']", "variant")


def kind(value: Column, schema: Column | None = None) -> Column:
    """JSON kind of a member value: absent, null, string, number, boolean, array or object.

    ``schema`` is the value's ``schema_of_variant`` when already computed.
    """
    schema = F.schema_of_variant(value) if schema is None else schema
    return (
        F.when(value.isNull(), F.lit(KIND_ABSENT))
        .when(F.is_variant_null(value), F.lit(KIND_NULL))
        .when(schema == "STRING", F.lit(KIND_STRING))
        .when(schema == "BOOLEAN", F.lit(KIND_BOOLEAN))
        .when(schema.startswith("ARRAY"), F.lit(KIND_ARRAY))
        .when(schema.startswith("OBJECT"), F.lit(KIND_OBJECT))
        .otherwise(F.lit(KIND_NUMBER))
    )


def member_texts(text: Column, names: list[str] | tuple[str, ...]) -> Column:
    """The members ``names`` of a JSON object as text, in one struct; null for absent and null.

    A string gives its own characters, anything else compact JSON with its members in order
    and its numbers as they are (``[50.0]``, ``7.0``), which a variant doesn't keep.
    """
    return F.from_json(text, ", ".join(f"`{name}` string" for name in names))


def is_truthy(value: Column, k: Column | None = None) -> Column:
    """Python truthiness of a member: absent, null, false, 0, "", [] and {} are false."""
    k = kind(value) if k is None else k
    return (
        F.when(k.isin(KIND_ABSENT, KIND_NULL), F.lit(False))
        .when(k == KIND_BOOLEAN, F.try_variant_get(value, "$", "boolean"))
        .when(k == KIND_NUMBER, F.try_variant_get(value, "$", "double") != 0.0)
        .when(k == KIND_STRING, F.length(F.try_variant_get(value, "$", "string")) > 0)
        .otherwise(~F.to_json(value).isin("[]", "{}"))
    )


def member_column(name: str) -> str:
    """Column name holding member ``name`` of the parsed object."""
    return "m_" + name.replace("@", "at_")


def kind_column(name: str) -> str:
    """Column name holding the JSON kind of member ``name``."""
    return "k_" + name.replace("@", "at_")


def text_column(name: str) -> str:
    """Column name holding the text of member ``name``."""
    return "t_" + name.replace("@", "at_")


def with_members(df: DataFrame, obj: str, names: list[str] | tuple[str, ...], texts: str | None = None) -> DataFrame:
    """Adds each member's variant (``m_<name>``) and JSON kind (``k_<name>``) as columns.

    With ``texts``, a column of ``member_texts``, also each member's text (``t_<name>``).

    Extracting each member once, then classifying it once, keeps the later
    rule expressions small: they refer to these columns instead of walking the
    variant again inside every branch.
    """
    values = {member_column(n): member(F.col(obj), n) for n in names}
    schemas = {f"s_{member_column(n)}": F.schema_of_variant(F.col(member_column(n))) for n in names}
    kinds = {kind_column(n): kind(F.col(member_column(n)), F.col(f"s_{member_column(n)}")) for n in names}
    own = {text_column(n): F.col(texts)[n] for n in names} if texts else {}
    return add_columns(df, values | own, schemas, kinds).drop(*schemas)
