"""Reading payload text written either as JSON or as a Python literal.

The API server writes most payloads as JSON; some are the ``repr`` of a
Python dict (single quotes, ``None``, ``True``, ``False``).  Strict JSON is
recognised in the JVM with ``try_parse_json``.  Only the remaining rows are
handed to a small Arrow-batched helper that reads the Python literal with
``ast.literal_eval`` and writes it back as compact JSON, so that every later
step works on one JSON form.  Lists, which are long, stay in the JVM unless they
use escapes that JSON lacks.
"""

from __future__ import annotations

import ast
import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Executors run these helpers without the package installed: they travel
# with the task, pickled by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _as_json(text: str | None, want: type) -> str | None:
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        try:
            value = ast.literal_eval(text.strip())
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            return None
    if not isinstance(value, want):
        return None
    if want is dict and not all(isinstance(k, str) for k in value):
        return None
    try:
        return json.dumps(value, ensure_ascii=False, separators=(",", ":"), allow_nan=False)
    except (TypeError, ValueError):
        return None


@F.pandas_udf(T.StringType())
def _object_literal_to_json(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: _as_json(t, dict), na_action="ignore")


@F.pandas_udf(T.StringType())
def _list_literal_to_json(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: _as_json(t, list), na_action="ignore")


def _strict_json(text: Column, opener: str) -> Column:
    return F.ltrim(text).startswith(opener) & F.try_parse_json(text).isNotNull()


def json_object_text(text: Column) -> Column:
    """Text of a JSON object, or null when ``text`` is neither a JSON object
    nor a Python dict literal.  Duplicate keys keep the last value."""
    is_json = _strict_json(text, "{")
    return F.when(is_json, text).otherwise(_object_literal_to_json(F.when(~is_json, text)))


# A quoted string of a Python literal or of JSON.
_STRING = r"""'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+\""""
# Python's names for JSON's constants.
_CONSTANTS = {"None": "null", "True": "true", "False": "false"}
# What Python and the lenient JSON reader read differently: escapes that JSON lacks, and numbers that are none.
_PYTHON_ONLY = r"""\\[^"\\/bfnrtu]|[\[:,]\s*[-+]?(?:NaN|Infinity|INF)"""


def plain_list_text(text: Column) -> Column:
    """A list, in JSON or as a Python literal, as text that ``from_json`` reads:
    Python's constants outside strings become those of JSON.  Null for texts that
    are no list or need Python's own rules (see :func:`python_list_text`)."""
    plain = text
    for name, constant in _CONSTANTS.items():
        plain = F.regexp_replace(plain, rf"\G((?:{_STRING}|(?!\b{name}\b)[^'\"])*+)\b{name}\b", f"$1{constant}")
    return F.when(text.rlike(r"(?s)^\s*\[.*\]\s*$") & ~text.rlike(_PYTHON_ONLY), plain)


# A character without a meaning of its own (private use), set around numbers.
_MARK = "\ue000"
_NUMBER = r"-?[0-9]++(?:[.eE+-][0-9.eE+-]*+)?+"


def marked_numbers(text: Column) -> Column:
    """JSON text whose numbers are marked strings: ``from_json`` writes numbers anew
    (1.10 as 1.1), but leaves strings alone.  See :func:`as_written`."""
    marked = F.regexp_replace(text, rf'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-])*+)({_NUMBER})', f'$1"{_MARK}$2{_MARK}"')
    return F.when(text.contains(_MARK), text).otherwise(marked)


def as_written(value: Column) -> Column:
    """A text read from :func:`marked_numbers`, with its numbers as they were."""
    return F.when(value.contains(_MARK), F.regexp_replace(value, f'"?{_MARK}({_NUMBER}){_MARK}"?', "$1")).otherwise(value)


def python_list_text(text: Column) -> Column:
    """JSON text of a list read by Python itself; null when it cannot."""
    return _list_literal_to_json(text)
