"""Tables dumped as text by a relational database: one line per row, tabs between the columns.

A null is ``\\N``, a boolean ``t`` or ``f``, a binary two backslashes, ``x`` and
lower-case hex. Backslashes and control characters in text are escaped with a backslash.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL = "\\N"
# The letter after the backslash for each escaped control character.
ESCAPES = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "v": "\v"}


def _unescaped(text: Column) -> Column:
    """``text`` without its escapes; null if a backslash starts none."""
    # Escaped backslashes come out first, so that what follows one isn't taken for an escape.
    parts = F.transform(F.split(text, r"\\\\"), lambda part: reduce(
        lambda done, e: F.replace(done, F.lit("\\" + e), F.lit(ESCAPES[e])), ESCAPES, part))
    return F.when(~F.exists(parts, lambda part: part.contains("\\")), F.array_join(parts, "\\"))


def _value(text: Column, dtype: T.DataType) -> Column:
    """The value that ``text`` stands for; null if it stands for none."""
    if isinstance(dtype, T.StringType):
        return _unescaped(text)
    if isinstance(dtype, T.BinaryType):
        return F.when(text.rlike(r"^\\\\x[0-9a-f]*$") & (F.length(text) % 2 == 1), F.unhex(F.substr(text, F.lit(4))))
    if isinstance(dtype, T.BooleanType):
        return F.when(text == "t", True).when(text == "f", False)
    number = text.try_cast(dtype)
    return F.when(number.cast("string") == text, number)


def read_dumped_table(spark: SparkSession, path: str, table_schema: T.StructType) -> DataFrame:
    """The rows of one table's dump. A malformed line fails the job that reads it."""
    lines = spark.read.text(path, lineSep="\n").select("value", F.split("value", "\t").alias("cells"))
    fits = F.size("cells") == len(table_schema)

    def cell(number: int, field: T.StructField) -> Column:
        text = F.get("cells", F.lit(number))
        value = _value(text, field.dataType)
        wrong = F.raise_error(F.concat(F.lit(f"malformed {field.name} in dumped line: "), F.left("value", F.lit(200))))
        return F.when(fits & (text == NULL), F.lit(None)).when(fits & value.isNotNull(), value).otherwise(wrong).cast(field.dataType)

    return lines.select(*[cell(i, f).alias(f.name) for i, f in enumerate(table_schema)])
