"""An invented event log with the volumes, value mix and skew of a real one.

What is learned is small whatever the size of the log: counts per hour and
event name, and shares of frequent values.  All rows are drawn from these by
keyed hash, so the same log and seed give the same rows on any cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.draws import entity_id_uuid
from eventlake.functions.payload import typed
from eventlake.operators.generate import order_total_of
from eventlake.operators.validate import Field, Registry, type_kind, with_parsed_payload
from eventlake.schema import ENVELOPE_COLUMNS, ORDER_STAGES

#: Shares of values are kept to one part in this many.
SLOTS = 4096
#: Words taken from each kind of the vocabulary.
WORDS = 1000
#: Rows that are drawn from one row of the plan.
CHUNK = 10_000
#: Rows that a task draws and sorts for writing.
TASK_ROWS = 100_000
#: Steps per factor e in which numbers are learned.
NUMBER_STEPS = 20
_BETWEEN = "\x1f"


def _literal(values: list[str]) -> Column:
    return F.split(F.lit(_BETWEEN.join(values)), _BETWEEN)


def _in_proportion(counts: list[tuple[str, int]]) -> Column:
    """An array of SLOTS values that holds each value in proportion to its count."""
    total, passed, out = max(1, sum(n for _, n in counts)), 0, []
    for value, n in counts:
        passed += n
        out += [value] * (passed * SLOTS // total - len(out))
    return _literal(out)


def _family(name: Column) -> Column:
    """Order stages share their draws and shares, so an order keeps its payload."""
    return F.when(name.isin(ORDER_STAGES), "order").otherwise(name)


@dataclass
class Profile:
    """What an invented log takes over from the real one."""

    hours: DataFrame  # event_name, hour_start, n
    values: dict[tuple[str, str], list[tuple[str, int]]]  # by event name (or order) and field
    entities: list[tuple[str, int]]  # activity by rank; "" stands for all others
    others: int


def _learned_fields(reg: Registry, name: str) -> list[Field]:
    """Fields with few values or numbers; texts and ids are invented instead."""
    return [f for f in reg.fields[name] if f.domain.startswith("enum:")
            or type_kind(f.type) in ("boolean", "int") or (type_kind(f.type) == "number" and f.domain.startswith("range"))]


def _learned_value(field: Field) -> Column:
    if type_kind(field.type) not in ("number", "int"):
        return typed(F.col("_v"), field.name, "string")
    number = F.greatest(typed(F.col("_v"), field.name, "double"), F.lit(0.0))
    return F.floor(F.log1p(number) * NUMBER_STEPS).cast("string")


def learn_profile(clean: DataFrame, reg: Registry) -> Profile:
    """The profile of a clean event log."""
    hours = clean.groupBy("event_name", F.date_trunc("hour", "event_timestamp").alias("hour_start")).agg(F.count("*").alias("n"))
    found = F.lit(None).cast("array<struct<field:string,value:string>>")
    for name in reg.names:
        pairs = [F.struct(F.lit(f.name).alias("field"), _learned_value(f).alias("value")) for f in _learned_fields(reg, name)]
        found = F.when(F.col("event_name") == name, F.array(*pairs)).otherwise(found) if pairs else found
    counts = (with_parsed_payload(clean).select(_family(F.col("event_name")).alias("family"), F.inline(found))
              .groupBy("family", "field", "value")
              .agg(F.count("*").alias("n")))
    order = Window.partitionBy("family", "field").orderBy(F.desc("n"), "value")
    frequent = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SLOTS).orderBy("family", "field", "place")
    values: dict = {}
    for r in frequent.collect():
        values.setdefault((r.family, r.field), []).append((r.value, r.n))
    activity = clean.groupBy("entity_id").agg(F.count("*").alias("n"))
    entities, rows = activity.agg(F.count("*"), F.sum("n")).first()
    top = [n for n, in activity.select("n").orderBy(F.desc("n")).limit(SLOTS).collect()]
    ranks = [(str(i), n) for i, n in enumerate(top)] + [("", (rows or 0) - sum(top))]
    return Profile(hours, values, ranks, max(1, entities - len(top)))


class Inventor:
    """Columns of invented values; ``key`` tells rows (or orders) apart."""

    def __init__(self, profile: Profile, vocab: DataFrame, seed: int, key: Column):
        self.profile, self.seed, self.key = profile, seed, key
        self.words: dict[str, list[str]] = {}
        for r in vocab.where(F.col("idx") <= WORDS).select("kind", "idx", "value").distinct().orderBy("kind", "idx", "value").collect():
            self.words.setdefault(r.kind, []).append(r.value)

    def number(self, tag: str, below: int, key: Column | None = None) -> Column:
        """A whole number from 0 to ``below`` - 1."""
        return F.pmod(F.xxhash64(F.lit(f"{self.seed}:{tag}"), self.key if key is None else key), F.lit(below)).cast("int")

    def word(self, kind: str, tag: str = "") -> Column:
        words = self.words.get(kind, ["unknown"])
        return F.get(_literal(words), self.number(f"{kind}{tag}", len(words)))

    def mark(self, *parts: Column) -> Column:
        return F.md5(F.concat_ws(":", F.lit(str(self.seed)), *parts))

    def entity(self) -> Column:
        rank = F.get(_in_proportion(self.profile.entities), self.number("entity", SLOTS))
        other = self.number("other entity", self.profile.others).cast("string")
        return self.mark(F.lit("entity"), F.when(rank == "", F.concat(F.lit("other "), other)).otherwise(rank))

    def product(self, category: Column, tag: Column | None = None) -> Column:
        """A product of a category; low numbers are drawn more often."""
        key = self.key if tag is None else F.concat_ws(":", self.key, tag)
        rank = F.floor(F.pow(F.lit(200.0), self.number("product", SLOTS, key) / SLOTS)).cast("string")
        return self.mark(F.lit("product"), category, rank)

    def items(self) -> Column:
        """One to five order items; a product has one price."""
        def item(i: Column) -> Column:
            product = self.product(F.lit("order"), i.cast("string"))
            cents = 1000 + self.number("price", 19_000, product)
            quantity = 1 + self.number("quantity", 3, F.concat_ws(":", self.key, i.cast("string")))
            return F.struct(product.alias("product_id"), (cents / 100).alias("price"), quantity.alias("quantity"),
                            (cents * quantity / 100).alias("item_total"))
        return F.transform(F.sequence(F.lit(1), 1 + self.number("items", 5)), item)

    def text(self, field: Field) -> Column:
        if field.domain == "uuid":
            return entity_id_uuid(self.seed, field.name, self.key)
        if field.domain == "md5":
            return self.mark(F.lit(field.name), self.key)
        if field.domain == "ipv4":
            return F.concat_ws(".", *(1 + self.number(f"{field.name} {i}", 254) for i in range(4)))
        name = F.concat_ws(" ", self.word("first_name", field.name), self.word("last_name", field.name))
        if field.domain == "email":
            # The digits keep it apart from every real address.
            return F.concat(F.lower(F.replace(name, F.lit(" "), F.lit("."))), F.lit("."), F.substring(self.mark(F.lit("email"), self.key), 1, 12),
                            F.lit("@"), self.word("email_domain"))
        if field.domain.startswith("text:<city>"):
            return F.concat_ws(", ", self.word("city"), self.word("country"))
        if "address" in field.name:
            return F.concat(1 + self.number("house", 200), F.lit(" "), self.word("street"), F.lit(", "), self.word("city"))
        return name

    def value(self, event: str, field: Field) -> Column:
        """A value for a registered field, from the learned shares where there are any."""
        kind, counts = type_kind(field.type), self.profile.values.get(
            ("order" if event in ORDER_STAGES else event, field.name))
        if kind == "objects":
            return F.col("_items")
        if counts:
            slot = F.get(_in_proportion(counts), self.number(field.name, SLOTS))
            if kind not in ("number", "int"):
                return slot.cast("boolean") if kind == "boolean" else slot
            step = slot.cast("double") + self.number(f"{field.name} within", 1000) / 1000
            number = F.expm1(step / NUMBER_STEPS)
            return F.round(number).cast("int") if kind == "int" else F.greatest(F.round(number, 2), F.lit(0.01))
        if kind == "string":
            return self.text(field)
        return order_total_of(F.col("_items")) if kind == "number" else F.lit(1).cast("boolean" if kind == "boolean" else "int")

    def payload(self, reg: Registry) -> Column:
        out = F.lit(None).cast("string")
        for name in reg.names:
            fields = {f.name: self.value(name, f) for f in reg.fields[name]}
            if {"product_id", "category"} <= fields.keys():
                fields["product_id"] = self.product(fields["category"])
            out = F.when(F.col("event_name") == name, F.to_json(F.struct(*(c.alias(n) for n, c in fields.items())))).otherwise(out)
        return out


def invent_events(profile: Profile, reg: Registry, vocab: DataFrame, seed: int) -> DataFrame:
    """An invented log in the envelope columns with exactly the hourly counts of ``profile``.

    The n-th event of each order stage belongs to the n-th order, so orders
    keep their id, customer and items through all stages.
    """
    before = Window.partitionBy("event_name").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    cells = profile.hours.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0)))
    chunks = cells.select("event_name", "hour_start", "first", "n", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(CHUNK).cast("long"))).alias("at"))
    # The plan is small and what is drawn from it is not: tasks are counted by the rows they draw.
    tasks = max(chunks.sparkSession.sparkContext.defaultParallelism, -(-sum(n for _, n in profile.entities) // TASK_ROWS))
    rows = (chunks.repartition(tasks, "event_name", "hour_start", "at")
            .select("event_name", "hour_start", F.explode(F.sequence(F.col("first") + F.col("at"),
                                                                    F.col("first") + F.least(F.col("at") + CHUNK, "n") - 1)).alias("number")))
    rows = rows.withColumn("_key", F.concat_ws(":", _family(F.col("event_name")), "number"))
    invent = Inventor(profile, vocab, seed, F.col("_key"))
    category = F.create_map(*(F.lit(x) for pair in reg.category.items() for x in pair))
    within = F.pmod(F.xxhash64(F.lit(f"{seed}:time"), "event_name", "number"), F.lit(3_600_000_000))
    return (rows.withColumn("_items", F.when(F.col("event_name").isin(ORDER_STAGES), invent.items()))
            .select("event_name", F.timestamp_micros(F.unix_micros("hour_start") + within).alias("event_timestamp"),
                    F.try_element_at(category, "event_name").alias("event_category"), invent.payload(reg).alias("event_value"),
                    invent.entity().alias("entity_id")).select(*ENVELOPE_COLUMNS))
