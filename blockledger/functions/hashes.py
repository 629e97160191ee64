"""Hash helpers as Spark column expressions (no Python in the task).

Node software shows hashes byte-reversed ("display order"); Spark's
``reverse`` treats binary as text, so bytes are reversed through their hex
pairs instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_order(col: Column) -> Column:
    """Reverse the bytes of a binary column (wire order ↔ display order)."""
    pairs = F.regexp_extract_all(F.hex(col), F.lit("(..)"), 1)
    return F.unhex(F.array_join(F.reverse(pairs), ""))


def hex_text(col: Column) -> Column:
    """Upper-case hex text of a binary column."""
    return F.hex(col)


def double_sha256(col: Column) -> Column:
    """Double SHA-256 of a binary column, as 32 bytes in wire order."""
    return F.unhex(F.sha2(F.unhex(F.sha2(col, 256)), 256))


def header_hash(header: Column) -> Column:
    """Block hash in display order from the 80 serialized header bytes."""
    return display_order(double_sha256(header))
