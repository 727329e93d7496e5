"""JSON text of payloads that were written as Python dict literals."""

from __future__ import annotations

import ast
import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _plain(node: ast.expr):
    """The JSON value that an expression spells out; ValueError for anything else."""
    if isinstance(node, ast.Dict):
        names = [key.value if isinstance(key, ast.Constant) else None for key in node.keys]
        if not all(isinstance(name, str) for name in names) or len(set(names)) < len(names):
            raise ValueError("keys must be different texts")
        return dict(zip(names, map(_plain, node.values)))
    if isinstance(node, ast.List):
        return [_plain(item) for item in node.elts]
    value = ast.literal_eval(node)
    if value is not None and not isinstance(value, (str, int, float)):
        raise ValueError("no such value in JSON")
    return value


def dict_literal_to_json(text: str | None) -> str | None:
    """JSON text of a complete Python dict literal, or None.

    Quotes, escapes and nesting follow Python's own grammar.  Calls, names,
    tuples, repeated keys and cut-off text are refused.
    """
    try:
        tree = ast.parse((text or "").strip(), mode="eval").body
        return json.dumps(_plain(tree), allow_nan=False) if isinstance(tree, ast.Dict) else None
    except (SyntaxError, ValueError, RecursionError, MemoryError):
        return None


def dict_literals_to_json(text: Column) -> Column:
    """:func:`dict_literal_to_json` of a column, in Arrow batches."""
    def convert(texts: pd.Series) -> pd.Series:
        return texts.map(dict_literal_to_json)

    return F.pandas_udf(convert, "string")(text)
