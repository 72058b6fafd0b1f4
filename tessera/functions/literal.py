"""Reading catalogue cells as Python literals.

Catalogue exports hold Python-literal text in string cells: lists such as
``['fre', 'eng']``, tuples, dicts, numbers and ``None``.  Each cell becomes
``struct(kind, json)``: the literal's kind and its value as compact JSON.
Plain words, whole numbers and ``None`` are told by column expressions; only
cells that may be other literals are read with ``ast.literal_eval``, in an
Arrow-batched pandas UDF.
Text that is not a literal keeps kind 'text' and its JSON string, so no cell
is lost; typed columns can then be derived with ``from_json``.
"""

from __future__ import annotations

import ast
import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

LITERAL_TYPE = T.StructType([T.StructField("kind", T.StringType()),
                             T.StructField("json", T.StringType())])

_KINDS = [(bool, "bool"), (int, "int"), (float, "float"), (str, "str"), (list, "list"),
          (tuple, "tuple"), (dict, "dict"), (type(None), "none")]


def _jsonable(value):
    if isinstance(value, dict):
        return {str(k): _jsonable(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [_jsonable(v) for v in value]
    if value is None or isinstance(value, (bool, int, float, str)):
        return value
    raise ValueError(f"no JSON form for {type(value).__name__}")


def _dumps(value) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"), allow_nan=False)


def read_literal(text: str | None) -> tuple[str | None, str | None]:
    """(kind, json) of one cell; anything else stays as text.

    That includes literals JSON cannot hold: ellipses, sets, bytes, complex
    and infinite numbers and strings with half a surrogate pair.
    """
    if text is None:
        return None, None
    try:
        value = ast.literal_eval(text)
        found = _dumps(_jsonable(value))
        found.encode()
        return next(name for cls, name in _KINDS if isinstance(value, cls)), found
    except Exception:
        return "text", _dumps(text)


@F.pandas_udf(LITERAL_TYPE)
def literal_udf(cells: pd.Series) -> pd.DataFrame:
    """``struct(kind, json)`` of each cell (Arrow-batched)."""
    parsed = [read_literal(c) for c in cells]
    return pd.DataFrame(parsed, columns=["kind", "json"])


def literal_cell(cell: str) -> Column:
    """``struct(kind, json)`` of a text column's cells, null for null."""
    value = F.col(cell)
    # Words do not start a literal, but for the three constants and the prefixes of strings.
    word = F.rlike(value, F.lit(r"^\p{L}")) & ~F.rlike(value, F.lit(r"""^(?:None|True|False|[A-Za-z]{1,2}['"])"""))
    # Control characters are left to the JSON writer.
    text = (word | value.isin("", " ")) & ~F.rlike(value, F.lit(r"[\x00-\x1F]"))
    quoted = F.concat(F.lit('"'), F.replace(F.replace(value, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"')), F.lit('"'))
    number = F.rlike(value, F.lit(r"^[1-9][0-9]{0,17}\z"))
    read = literal_udf(F.when(~(text | number | (value == "None")), value))

    def found(kind: str, written: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), written.alias("json"))
    return (F.when(text, found("text", quoted)).when(number, found("int", value))
            .when(value == "None", found("none", F.lit("null"))).otherwise(read))
