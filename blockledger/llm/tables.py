"""What the text operators share: reading tables, carrying rows, plain words."""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII letters in lower case, ASCII punctuation as blanks, all other bytes as they are.
PLAIN = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def packed(df: DataFrame) -> DataFrame:
    """The rows as one struct column ``row``, so that columns added beside it can't clash with theirs."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))


def unpacked(df: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``row`` again, those named in ``changed`` with new values."""
    return df.select(*[changed.get(f.name, F.col("row")[f.name]).alias(f.name) for f in df.schema["row"].dataType])


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def plain_words(text: bytes | None) -> list[bytes]:
    """Words in lower case without ASCII punctuation."""
    return (text or b"").translate(PLAIN).split()


def grouped(texts: pa.Array, chars: int) -> Iterator[list[str | None]]:
    """The texts in order, in lists that end once they hold over ``chars`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py())
        size += len(group[-1] or "")
        if size > chars:
            yield group
            group, size = [], 0
    yield group
