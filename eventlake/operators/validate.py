"""Validation of raw events against the field registry.

The registry (one row per event name and payload field) is a small
configuration table: it is read once on the driver, its size checked, and
turned into column expressions.  Validation is therefore a narrow
projection: no join, no shuffle, one JSON parse per row.

Reasons, the first that applies: unknown_name, category_mismatch,
null_timestamp, null_entity, bad_json, missing_field, bad_type,
extra_field.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.names import normalize_entity, normalize_name
from eventlake.functions.payload import (INTEGRAL_TYPES, parse_json_text, present_in,
                                         top_level_types, type_is, typed)
from eventlake.schema import ENVELOPE_COLUMNS

# A registry is a schema description; more rows than this is not one.
MAX_REGISTRY_ROWS = 10_000

REASONS = ["unknown_name", "category_mismatch", "null_timestamp",
           "null_entity", "bad_json", "missing_field", "bad_type",
           "extra_field"]


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    required: bool
    domain: str


@dataclass
class Registry:
    """Expected payload fields per event name, in serialisation order."""

    category: dict[str, str] = field(default_factory=dict)
    fields: dict[str, list[Field]] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return sorted(self.category)

    def names_of(self, category: str) -> list[str]:
        return [n for n in self.names if self.category[n] == category]

    def field_types(self, names: list[str] | None = None) -> dict[str, str]:
        """Field name -> type over the given names, first occurrence wins."""
        out: dict[str, str] = {}
        for n in names or self.names:
            for f in self.fields[n]:
                out.setdefault(f.name, f.type)
        return out


def load_registry(df: DataFrame) -> Registry:
    """Read a field registry table into a :class:`Registry`."""
    rows = (df.select("event_name", "field_pos", "event_category", "field_name",
                      "field_type", "required", "domain")
            .dropDuplicates(["event_name", "field_pos"])
            .limit(MAX_REGISTRY_ROWS + 1).collect())
    if len(rows) > MAX_REGISTRY_ROWS:
        raise ValueError("field registry is too large to be a schema table")
    reg = Registry()
    for r in sorted(rows, key=lambda r: (r.event_name, r.field_pos)):
        reg.category[r.event_name] = r.event_category
        reg.fields.setdefault(r.event_name, []).append(
            Field(r.field_name, r.field_type, bool(r.required), r.domain))
    return reg


def _by_name(n: Column, per_name: dict[str, Column], default: Column) -> Column:
    expr = None
    for name, value in per_name.items():
        expr = F.when(n == name, value) if expr is None else expr.when(n == name, value)
    return default if expr is None else expr.otherwise(default)


def _array_lit(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


def registered_keys(n: Column, reg: Registry) -> Column:
    """Array of the registered field names of the event name ``n``."""
    return _by_name(n, {name: _array_lit([f.name for f in fs])
                        for name, fs in reg.fields.items()},
                    F.array().cast("array<string>"))


def type_kind(ddl_type: str) -> str:
    """JSON type class a registry type expects."""
    kind = ddl_type.strip().lower()
    if kind == "string":
        return "string"
    if kind in ("double", "float"):
        return "number"
    if kind in ("int", "integer", "bigint", "long"):
        return "int"
    if kind == "boolean":
        return "boolean"
    if kind.startswith("array<struct"):
        return "objects"
    raise ValueError(f"unsupported registry type {ddl_type!r}")


def field_spec(reg: Registry) -> Column:
    """Literal map: event name -> array of (field name, JSON type class)."""
    pairs = []
    for name, fs in reg.fields.items():
        pairs += [F.lit(name), F.array(*[F.struct(F.lit(f.name).alias("name"),
                                                  F.lit(type_kind(f.type)).alias("kind"))
                                         for f in fs])]
    return F.create_map(*pairs)


def category_map(reg: Registry) -> Column:
    pairs = []
    for name, c in reg.category.items():
        pairs += [F.lit(name), F.lit(c)]
    return F.create_map(*pairs)


def fits(t: Column, kind: Column) -> Column:
    """Whether variant type name ``t`` belongs to the JSON type class ``kind``."""
    ints = t.isin(*INTEGRAL_TYPES)
    return (F.when(kind == "string", t == "STRING")
            .when(kind == "number", ints | t.isin("DOUBLE", "FLOAT") | t.startswith("DECIMAL"))
            .when(kind == "int", ints)
            .when(kind == "boolean", t == "BOOLEAN")
            .when(kind == "objects", t.isin("ARRAY<OBJECT>", "ARRAY<VOID>"))
            .otherwise(F.lit(False)))


def with_parsed_payload(events: DataFrame) -> DataFrame:
    """Add ``_v`` (the payload as a variant, NULL unless a JSON object) and
    ``_t`` (its top-level key -> type map), parsing each payload once.

    Both come out of a one-row generator: the optimizer copies an aliased
    expression into every filter pushed below its projection, which would
    parse the payload once per check; a filter cannot move below a
    generator that produces the columns it reads.
    """
    parsed = events.select("*", F.inline(F.array(F.struct(
        parse_json_text("event_value").alias("_p")))))
    s = F.schema_of_variant("_p")
    return parsed.select("*", F.inline(F.array(F.struct(
        F.when(s.startswith("OBJECT"), F.col("_p")).alias("_v"),
        F.when(s.startswith("OBJECT"), top_level_types(F.col("_p"))).alias("_t"))))).drop("_p")


def with_reason(events: DataFrame, reg: Registry) -> DataFrame:
    """Add ``reason``: the first failed check, NULL for a valid event.

    The registry becomes two literal maps, so the check is the same small
    expression whatever the number of event names and fields.  Also adds
    ``_n`` (normalised name), ``_v`` (parsed payload) and ``_t`` (its
    top-level types) for later steps of the same plan.
    """
    n, v, t = F.col("_n"), F.col("_v"), F.col("_t")
    fields = F.col("_fields")

    def type_of(f: Column) -> Column:
        return F.try_element_at(t, f["name"])

    missing = F.exists(fields, lambda f: F.coalesce(type_of(f), F.lit("VOID")) == "VOID")
    bad_type = F.exists(fields, lambda f: ~fits(type_of(f), f["kind"]))
    extra = F.size(F.array_except(F.map_keys(t), F.transform(fields, lambda f: f["name"]))) > 0
    reason = (F.when(F.col("_cat").isNull(), "unknown_name")
              .when(~F.col("event_category").eqNullSafe(F.col("_cat")), "category_mismatch")
              .when(F.col("event_timestamp").isNull(), "null_timestamp")
              .when(F.col("entity_id").isNull() | (F.trim("entity_id") == ""), "null_entity")
              .when(v.isNull(), "bad_json")
              .when(missing, "missing_field")
              .when(bad_type, "bad_type")
              .when(extra, "extra_field"))
    named = (events.withColumn("_n", normalize_name("event_name"))
             .withColumn("_cat", F.try_element_at(category_map(reg), n))
             .withColumn("_fields", F.try_element_at(field_spec(reg), n)))
    return (with_parsed_payload(named).withColumn("reason", reason)
            .drop("_cat", "_fields"))


def quarantine_invalid_events(events: DataFrame, reg: Registry) -> DataFrame:
    """Failing occurrences with their five columns unchanged and a reason."""
    return (with_reason(events, reg).where(F.col("reason").isNotNull())
            .select(*ENVELOPE_COLUMNS, "reason"))


def normalize_valid(events: DataFrame, reg: Registry) -> DataFrame:
    """Valid occurrences with names and ids normalised (repeats kept)."""
    return (with_reason(events, reg).where(F.col("reason").isNull())
            .select(F.col("_n").alias("event_name"), "event_timestamp",
                    "event_category", "event_value",
                    normalize_entity("entity_id").alias("entity_id")))


def clean_event_log(events: DataFrame, reg: Registry) -> DataFrame:
    """Valid events, normalised, each distinct row once."""
    return normalize_valid(events, reg).dropDuplicates(ENVELOPE_COLUMNS)


def payload_error_counts(events: DataFrame, reg: Registry) -> DataFrame:
    """Failing occurrences per category, normalised name and reason."""
    return (with_reason(events, reg).where(F.col("reason").isNotNull())
            .groupBy("event_category", F.col("_n").alias("event_name"), "reason")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def _registered_objects(events: DataFrame, reg: Registry) -> DataFrame:
    named = events.select(normalize_name("event_name").alias("event_name"), "event_value")
    return (with_parsed_payload(named.where(F.col("event_name").isin(*reg.names)))
            .where(F.col("_v").isNotNull()))


def payload_key_drift(events: DataFrame, reg: Registry) -> DataFrame:
    """Unexpected and missing payload keys per event name, with row counts."""
    base = _registered_objects(events, reg).select(
        "event_name", F.map_keys("_t").alias("keys"),
        registered_keys(F.col("event_name"), reg).alias("registered"))
    extra = base.select("event_name", F.explode(F.array_distinct(
        F.array_except("keys", "registered"))).alias("key"), F.lit("extra").alias("kind"))
    missing = base.select("event_name", F.explode(F.array_except(
        "registered", "keys")).alias("key"), F.lit("missing").alias("kind"))
    return (extra.unionByName(missing).groupBy("event_name", "key", "kind")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def payload_field_profile(events: DataFrame, reg: Registry) -> DataFrame:
    """Presence, distinct values and value range of every registered field.

    Values are grouped before fields are, so no distinct count multiplies
    rows; a field whose event never occurs has zero counts.
    """
    v = F.col("_v")
    base = _registered_objects(events, reg)
    per_name = {}
    for name, fs in reg.fields.items():
        elems = []
        for f in fs:
            kind = f.type.strip().lower()
            fits = type_is(F.element_at(F.col("_t"), F.lit(f.name)), f.type)
            s = F.when(fits, typed(v, f.name, "string")) if kind == "string" else F.lit(None).cast("string")
            num = (F.when(fits, typed(v, f.name, "double")) if kind in ("double", "float")
                   else F.lit(None).cast("double"))
            whole = (F.when(fits, typed(v, f.name, "bigint")) if type_kind(kind) == "int"
                     else F.lit(None).cast("bigint"))
            b = F.when(fits, typed(v, f.name, "boolean")) if kind == "boolean" else F.lit(None).cast("boolean")
            elems.append(F.struct(F.lit(f.name).alias("field_name"),
                                  F.lit(kind).alias("kind"),
                                  present_in(F.col("_t"), f.name).alias("present"),
                                  s.alias("s"), num.alias("d"), whole.alias("i"),
                                  b.alias("b")))
        per_name[name] = F.array(*elems)
    exploded = base.select("event_name", F.inline(_by_name(
        F.col("event_name"), per_name, F.lit(None))))
    text = (F.when(F.col("kind") == "boolean", F.col("b").cast("string"))
            .otherwise(F.coalesce("s", F.col("i").cast("string"), F.col("d").cast("string"))))
    values = (exploded.withColumn("text", text).groupBy("event_name", "field_name", "text", "i", "d")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("present").alias("n_present")))
    number = F.coalesce(F.col("i").cast("decimal(38,18)"), F.lit(0).cast("decimal(38,18)"))
    order = F.struct(number, F.coalesce("d", F.lit(0.0)), "text")
    found = values.groupBy("event_name", "field_name").agg(
        F.sum("n").alias("n_rows"), F.sum("n_present").alias("n_present"),
        F.count("text").alias("n_distinct"),
        F.min(F.when(F.col("text").isNotNull(), order))["text"].alias("min_value"),
        F.max(F.when(F.col("text").isNotNull(), order))["text"].alias("max_value"))
    registered = events.sparkSession.createDataFrame(
        [(name, f.name, type_kind(f.type) != "objects") for name, fs in reg.fields.items() for f in fs],
        "event_name string, field_name string, single boolean")
    return (registered.join(found, ["event_name", "field_name"], "left")
            .fillna(0, ["n_rows", "n_present", "n_distinct"])
            .withColumn("n_distinct", F.when(F.col("single"), F.col("n_distinct"))).drop("single"))
