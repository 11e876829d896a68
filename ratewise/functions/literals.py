"""Python literal text: writing it with Column expressions, reading it back.

Two dump formats of this domain are Python literals rather than JSON: the
catalog metadata dump (one dict per line) and the tuple text that scoring jobs
exchange. Writing is pure Column arithmetic. Reading uses the standard
library's literal parser in one small Arrow-batched helper that turns each
line into strict JSON; everything after that (field access, casts) is
JVM-side variant and JSON handling.
"""

from __future__ import annotations

import ast
import json
import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Tasks receive the literal parser by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Writing ---------------------------------------------------------------

def py_str(col: Column) -> Column:
    """A Python string literal of ``col``, or None.

    A JSON string literal is also a valid Python literal with the same value
    (Spark's JSON writer never emits the one escape Python lacks, ``\\/``).
    """
    quoted = F.to_json(F.array(col))  # '["..."]'
    inner = F.substring(quoted, F.lit(2), F.length(quoted) - F.lit(2))
    return F.when(col.isNull(), F.lit("None")).otherwise(inner)


def py_number(col: Column) -> Column:
    """A Python numeric literal of ``col`` (exact round trip for doubles), or None."""
    return F.coalesce(col.cast("string"), F.lit("None"))


def py_histogram(prefix: str) -> Column:
    """``{1: c1, 2: c2, 3: c3, 4: c4, 5: c5}`` from the five ``prefix`` columns."""
    parts = []
    for s in (1, 2, 3, 4, 5):
        if parts:
            parts.append(F.lit(", "))
        parts += [F.lit(f"{s}: "), py_number(F.col(f"{prefix}{s}"))]
    return F.concat(F.lit("{"), *parts, F.lit("}"))


def py_tuple(*items: Column) -> Column:
    """``(a, b, ...)`` from already formatted items."""
    parts = []
    for item in items:
        if parts:
            parts.append(F.lit(", "))
        parts.append(item)
    return F.concat(F.lit("("), *parts, F.lit(")"))


# Reading ---------------------------------------------------------------

def _jsonable(value):
    if isinstance(value, dict):
        return {k if isinstance(k, str) else str(k): _jsonable(v) for k, v in value.items()}
    if isinstance(value, (list, tuple, set, frozenset)):
        return [_jsonable(v) for v in value]
    if isinstance(value, bytes):
        return value.decode("latin-1")
    if isinstance(value, float) and not math.isfinite(value):
        return None
    if isinstance(value, complex):
        return str(value)
    return value


def literal_to_json(text: str | None) -> str | None:
    """Strict ASCII JSON for one Python literal, or None when ``text`` is not one.

    Surrounding white space is ignored. Tuples and sets become arrays and
    non-string dict keys their text (``{1: 2}`` becomes ``{"1": 2}``).
    """
    if text is None:
        return None
    stripped = text.strip()
    if not stripped:
        return None
    try:
        value = ast.literal_eval(stripped)
        return json.dumps(_jsonable(value), allow_nan=False)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError, OverflowError):
        return None


@F.pandas_udf(StringType())
def literal_json(lines: pd.Series) -> pd.Series:
    """Arrow-batched ``literal_to_json`` over a string column."""
    return pd.Series([literal_to_json(x) if isinstance(x, str) else None for x in lines],
                     dtype=object)
