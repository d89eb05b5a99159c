"""Content checksums for detecting whether redelivered rows have changed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, isnull, shiftright, xxhash64


def content_digest(*columns: str) -> Column:
    """Aggregate rows into an order-independent checksum, ``digest``. Collisions are unlikely.

    Duplicate rows cancel out under XOR, so a sum and the row count are included in the hash.
    """
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return xxhash64(
        bit_xor(row_hash), F.sum(shiftright(row_hash, 44)), count("*")
    ).alias("digest")
