"""JSON payload expressions built on Spark's VARIANT type.

``parse_object`` turns payload text into a variant once per row; field
presence, JSON type and typed values are then read from the variant without
parsing the text again.  The parser is strict JSON: single quotes,
``True``/``False``, ``NaN``, duplicate keys and truncated text give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that is one JSON object and nothing after it.
_OBJECT_TEXT = r"(?s)^\s*\{.*\}\s*$"

INTEGRAL_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def parse_json_text(text: Column | str) -> Column:
    """Variant of JSON text, NULL unless the text is one JSON object and
    nothing after it.  Use on payloads already known to be objects."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(_OBJECT_TEXT), F.try_parse_json(t))


def parse_object(text: Column | str) -> Column:
    """Variant of a JSON object text; NULL for anything else."""
    v = parse_json_text(text)
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def top_level_types(v: Column) -> Column:
    """Map of top-level key -> type name of a variant object.

    Keys are exact, whatever characters they hold.  A nested object is
    OBJECT; an array is ARRAY<OBJECT> if every element is an object,
    ARRAY<VOID> if it is empty and ARRAY otherwise.  NULL unless ``v`` is an
    object.
    """
    def name(value: Column) -> Column:
        schema = F.schema_of_variant(value)
        elements = F.try_variant_get(value, "$", "array<variant>")
        objects = F.forall(elements, lambda e: F.coalesce(
            F.schema_of_variant(e).startswith("OBJECT"), F.lit(False)))
        return (F.when(schema.startswith("OBJECT"), "OBJECT")
                .when(schema.startswith("ARRAY"), F.when(F.size(elements) == 0, "ARRAY<VOID>")
                      .when(objects, "ARRAY<OBJECT>").otherwise("ARRAY"))
                .otherwise(F.coalesce(schema, F.lit("VOID"))))
    return F.transform_values(F.try_variant_get(v, "$", "map<string,variant>"),
                              lambda _, value: name(value))


def type_is(t: Column, ddl_type: str) -> Column:
    """Whether a variant type name fits a registry type: string; any number
    for double; an integral number for int; boolean; an array of objects
    (or an empty array) for array<struct<...>>."""
    kind = ddl_type.strip().lower()
    if kind == "string":
        return t == "STRING"
    if kind in ("double", "float"):
        return t.isin(*INTEGRAL_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    if kind in ("int", "integer", "bigint", "long"):
        return t.isin(*INTEGRAL_TYPES)
    if kind == "boolean":
        return t == "BOOLEAN"
    if kind.startswith("array<struct"):
        return t.isin("ARRAY<OBJECT>", "ARRAY<VOID>")
    raise ValueError(f"unsupported registry type {ddl_type!r}")


def present_in(types: Column, field: str) -> Column:
    """Key present in a top-level type map with a non-null value."""
    t = F.element_at(types, F.lit(field))
    return t.isNotNull() & (t != "VOID")


def path(field: str) -> str:
    escaped = field.replace("'", "\\'")
    return f"$['{escaped}']"


def typed(v: Column, field: str, ddl_type: str) -> Column:
    """Field value cast to its registry type (NULL when it does not fit)."""
    return F.try_variant_get(v, path(field), ddl_type)
