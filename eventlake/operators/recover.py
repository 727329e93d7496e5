"""Repair of quarantined events whose content can still be read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.names import normalize_name
from eventlake.functions.payload import parse_object
from eventlake.functions.pydict import dict_literals_to_json
from eventlake.operators.validate import (Registry, category_map, field_spec, normalize_valid,
                                          with_reason)
from eventlake.schema import ENVELOPE, ENVELOPE_COLUMNS

_INTEGER = r"\A-?(0|[1-9]\d*)\z"
_NUMBER = r"\A-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"


def _repaired_value(value: Column, kind: Column) -> Column:
    """A payload value, read as a number where the registry wants one.

    Numbers for ``double`` fields are spelled alike, so equal payloads stay
    equal as text.
    """
    text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    number = F.coalesce(F.when(text.rlike(_NUMBER), text.try_cast("double")),
                        F.when(text.isNull(), F.try_variant_get(value, "$", "double")))
    return (F.when((kind == "int") & text.rlike(_INTEGER), F.try_parse_json(text))
            .when(kind == "number", F.coalesce(F.try_parse_json(number.cast("string")), value))
            .otherwise(value))


def repair_events(failed: DataFrame, reg: Registry) -> DataFrame:
    """``failed`` with the column ``repaired``: its event after all repairs.

    The category becomes the registered one of the event name.  A payload
    written as a Python dict literal is read as that object, text in number
    fields that is a JSON number becomes the number, and unregistered keys
    go.  Nothing is guessed: what is missing or cut off stays so.
    """
    parsed = failed.select("*", F.inline(F.array(F.struct(parse_object("event_value").alias("_json")))))
    literal = dict_literals_to_json(F.when(F.col("_json").isNull(), F.col("event_value")))
    parsed = parsed.withColumn("_literal", literal)
    name = normalize_name("event_name")
    values = F.try_variant_get(F.coalesce("_json", parse_object("_literal")), "$", "map<string,variant>")
    # A one-row generator keeps the payload from being parsed again for every use.
    parsed = parsed.select("*", F.inline(F.array(F.struct(
        values.alias("_values"), F.try_element_at(field_spec(reg), name).alias("_fields"),
        F.coalesce(F.try_element_at(category_map(reg), name), F.col("event_category")).alias("_category")))))
    present = F.filter("_fields", lambda f: F.array_contains(F.map_keys("_values"), f["name"]))
    payload = F.map_from_arrays(
        F.transform(present, lambda f: f["name"]),
        F.transform(present, lambda f: _repaired_value(F.try_element_at("_values", f["name"]), f["kind"])))
    return parsed.select(*failed.columns, F.struct(
        "event_name", "event_timestamp", F.col("_category").alias("event_category"),
        F.coalesce(F.to_json(payload), F.col("event_value")).alias("event_value"), "entity_id").alias("repaired"))


def recover_events(spark: SparkSession, failed: DataFrame, reg: Registry, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Repair quarantined events and store the outcome under ``out_dir``.

    ``failed`` has the envelope columns and ``reason``.  Returns the recovered
    events, normalised like the clean log and each once, and the rows that
    stay in quarantine, unchanged and with their reason.  An event is
    recovered only if the ordinary validation then finds nothing wrong.
    """
    repaired = repair_events(failed.select(*ENVELOPE_COLUMNS, F.col("reason").alias("first_reason")), reg)
    original = F.struct(*ENVELOPE_COLUMNS, F.col("first_reason").alias("reason")).alias("original")
    (with_reason(repaired.select(original, "repaired.*"), reg)
     .select("original", *ENVELOPE_COLUMNS, F.col("reason").isNull().alias("recovered"))
     .write.partitionBy("recovered").parquet(f"{out_dir}/repaired"))
    schema = T.StructType([T.StructField("original", failed.select(*ENVELOPE_COLUMNS, "reason").schema),
                           *ENVELOPE.fields, T.StructField("recovered", T.BooleanType())])
    done = spark.read.schema(schema).parquet(f"{out_dir}/repaired")
    good = normalize_valid(done.where("recovered").select(*ENVELOPE_COLUMNS), reg)
    return good.dropDuplicates(ENVELOPE_COLUMNS), done.where("not recovered").select("original.*")
