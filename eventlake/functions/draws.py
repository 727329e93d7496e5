"""Keyed random draws.

Every random value is a pure function of (seed, tag, row key):

    h(tag) = first 15 hex digits of md5("<seed>:<tag>:<key>") as an integer

so a table drawn with the same seed is the same whatever its partitioning,
executor losses only recompute identical values, and any engine with MD5
can reproduce a column.  The tag names the family and field
(``order.item.price``); reusing a tag correlates fields.  Keys must be
unique and non-null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlake.functions.dates import micros, utc


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_md5(seed: int | str, tag: str, key: Column | str) -> Column:
    """Lower-case hex MD5 of ``<seed>:<tag>:<key>``."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(tag), _col(key).cast("string")))


def keyed_hash(seed: int | str, tag: str, key: Column | str) -> Column:
    """h(tag): a non-negative 60-bit integer."""
    return F.conv(F.substring(keyed_md5(seed, tag, key), 1, 15), 16, 10).cast("bigint")


def draw_int(seed: int | str, tag: str, key: Column | str, lo: int, hi: int) -> Column:
    """Uniform integer in [lo, hi], both ends included."""
    if hi < lo:
        raise ValueError("hi must not be below lo")
    return (F.lit(lo) + F.pmod(keyed_hash(seed, tag, key), F.lit(hi - lo + 1))).cast("int")


def draw_choice(seed: int | str, tag: str, key: Column | str, values: list) -> Column:
    """Uniform pick from ``values`` (1 + h mod k, 1-based)."""
    if not values:
        raise ValueError("values must not be empty")
    idx = (F.lit(1) + F.pmod(keyed_hash(seed, tag, key), F.lit(len(values)))).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def draw_bool(seed: int | str, tag: str, key: Column | str) -> Column:
    """True when h is odd."""
    return F.pmod(keyed_hash(seed, tag, key), F.lit(2)) == 1


def draw_cents(seed: int | str, tag: str, key: Column | str, lo: float, hi: float) -> Column:
    """Uniform whole number of cents in [lo, hi] (amounts in units)."""
    lo_c, hi_c = int(round(lo * 100)), int(round(hi * 100))
    if hi_c < lo_c:
        raise ValueError("hi must not be below lo")
    return F.lit(lo_c) + F.pmod(keyed_hash(seed, tag, key), F.lit(hi_c - lo_c + 1))


def draw_amount(seed: int | str, tag: str, key: Column | str, lo: float, hi: float) -> Column:
    """Uniform amount with two decimals in [lo, hi]; every cent equally likely."""
    return (draw_cents(seed, tag, key, lo, hi) / 100).cast("double")


def draw_timestamp(seed: int | str, tag: str, key: Column | str,
                   start: str | dt.datetime, end: str | dt.datetime) -> Column:
    """Uniform instant with microsecond precision in [start, end).

    Bounds are datetimes (naive means UTC) or ISO-8601 text with optional
    ``Z`` or offset.
    """
    s, e = micros(utc(start)), micros(utc(end))
    if e <= s:
        raise ValueError("end must be after start")
    return F.timestamp_micros(F.lit(s) + F.pmod(keyed_hash(seed, tag, key), F.lit(e - s)))


def draw_timestamp_between(seed: int | str, tag: str, key: Column | str,
                           start: Column, end: Column) -> Column:
    """Like :func:`draw_timestamp` with per-row bound columns."""
    s, e = F.unix_micros(start), F.unix_micros(end)
    return F.timestamp_micros(s + F.pmod(keyed_hash(seed, tag, key), e - s))


def draw_pool_id(seed: int | str, tag: str, key: Column | str, prefix: str,
                 size: int) -> Column:
    """MD5 of ``<prefix>_<1 + h mod size>``: a foreign key into a fixed pool."""
    n = F.lit(1) + F.pmod(keyed_hash(seed, tag, key), F.lit(size))
    return F.md5(F.concat(F.lit(f"{prefix}_"), n.cast("string")))


def draw_ipv4(seed: int | str, tag: str, key: Column | str) -> Column:
    """``a.b.c.d`` with each octet 1..255 from tags ``<tag>.1`` .. ``<tag>.4``."""
    return F.concat_ws(".", *[draw_int(seed, f"{tag}.{i}", key, 1, 255).cast("string")
                              for i in range(1, 5)])


def draw_template(fmt: str, *parts: Column) -> Column:
    """Fill a ``format_string`` template from drawn parts."""
    return F.format_string(fmt, *parts)


def entity_id_uuid(seed: int | str, tag: str, key: Column | str) -> Column:
    """A version-4 UUID from the keyed MD5 ``m`` (digits 1-32):
    m1-8 - m9-12 - 4 m14-16 - v m18-20 - m21-32, v = "89ab"[m17 mod 4]."""
    m = keyed_md5(seed, tag, key)
    v = F.element_at(F.array(*[F.lit(c) for c in "89ab"]),
                     (F.pmod(F.conv(F.substring(m, 17, 1), 16, 10).cast("int"), F.lit(4))
                      + 1).cast("int"))
    return F.concat(F.substring(m, 1, 8), F.lit("-"), F.substring(m, 9, 4), F.lit("-4"),
                    F.substring(m, 14, 3), F.lit("-"), v, F.substring(m, 18, 3), F.lit("-"),
                    F.substring(m, 21, 12))
