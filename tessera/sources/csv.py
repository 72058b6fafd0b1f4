"""Headed CSV files that round-trip.

Values keep their leading and trailing spaces, quotes are doubled inside
double-quoted fields, and multi-line fields are read back whole.  On reading,
the usual spreadsheet null tokens become null, and a value that does not
fit its column's type fails the read instead of silently becoming null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Cell texts read as missing values (the common spreadsheet/pandas tokens).
NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
               "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
               "nan", "null"]

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headed CSV parts (no index column)."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).option("quoteAll", "true").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType,
             null_tokens=NULL_TOKENS) -> DataFrame:
    """Read headed CSV with a known schema; null tokens in text become null."""
    df = (spark.read.options(**_CSV_OPTIONS).option("multiLine", "true")
          .option("mode", "FAILFAST").schema(schema).csv(path))
    return df.withColumns({f.name: F.when(~F.col(f.name).isin(*null_tokens), F.col(f.name))
                           for f in schema.fields if isinstance(f.dataType, StringType)})
