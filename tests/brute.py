"""Plain-Python statements of the rules, used to check the Spark jobs."""

from __future__ import annotations

import json
import re


def norm_name(s):
    if s is None:
        return None
    return re.sub(" +", "_", s.strip(" ").lower())


class _Bad(Exception):
    pass


def _no_constants(name):
    raise _Bad(name)


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Bad("duplicate key")
    return dict(pairs)


def strict_object(text):
    """The JSON object in ``text``, or None (NaN and duplicate keys fail)."""
    if text is None:
        return None
    try:
        obj = json.loads(text, parse_constant=_no_constants, object_pairs_hook=_no_duplicates)
    except (ValueError, _Bad):
        return None
    return obj if isinstance(obj, dict) else None


def fits(value, ddl_type: str) -> bool:
    kind = ddl_type.strip().lower()
    if kind == "string":
        return isinstance(value, str)
    if kind == "double":
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    if kind == "int":
        return isinstance(value, int) and not isinstance(value, bool)
    if kind == "boolean":
        return isinstance(value, bool)
    if kind.startswith("array<struct"):
        return isinstance(value, list) and all(isinstance(x, dict) for x in value)
    raise ValueError(kind)


def reason(row, registry: dict) -> str | None:
    """First failed check of a raw event; ``registry`` maps name ->
    (category, [(field, type), ...])."""
    n = norm_name(row["event_name"])
    if n not in registry:
        return "unknown_name"
    category, fields = registry[n]
    if row["event_category"] != category:
        return "category_mismatch"
    if row["event_timestamp"] is None:
        return "null_timestamp"
    if row["entity_id"] is None or row["entity_id"].strip(" ") == "":
        return "null_entity"
    obj = strict_object(row["event_value"])
    if obj is None:
        return "bad_json"
    if any(obj.get(f) is None for f, _ in fields):
        return "missing_field"
    if any(not fits(obj[f], t) for f, t in fields):
        return "bad_type"
    if set(obj) - {f for f, _ in fields}:
        return "extra_field"
    return None


def registry_dict(reg) -> dict:
    return {name: (reg.category[name], [(f.name, f.type) for f in fs])
            for name, fs in reg.fields.items()}


def gap_groups(times, gap_us: int) -> list:
    """Start time of each time's group, for times of one key."""
    order = sorted(times)
    start, prev, out = None, None, {}
    for t in order:
        if prev is None or (t - prev).total_seconds() * 1e6 > gap_us:
            start = t
        out.setdefault(t, start)
        prev = t
    return [out[t] for t in times]
