"""Time-ordered 64-bit ids: milliseconds since an epoch in the high 41 bits,
a 22-bit sequence below (5 datacenter + 5 worker + 12 sequence bits)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.ordinals import ordinals

# Epoch of the id layout, in milliseconds since 1970.
ID_EPOCH_MS = 1288834974657
SEQUENCE_BITS = 22


def generate_ids(frame: DataFrame, order: list[str], base_ms: int, epoch_ms: int = ID_EPOCH_MS,
                 out: str = "gen_id") -> DataFrame:
    """Give each row ``((base_ms - epoch) << 22) + ordinal`` as decimal text.

    The ordinal is the row's exact position by ``order``, so ids are unique,
    deterministic and follow ``order``.  A run of n rows fills ``ceil(n / 2^22)``
    milliseconds from ``base_ms``; later runs must start after them.
    """
    if base_ms < epoch_ms:
        raise ValueError("base_ms precedes the id epoch")
    base = (base_ms - epoch_ms) << SEQUENCE_BITS
    numbered = ordinals(frame, [], order, "_seq")
    return numbered.withColumn(out, (F.lit(base).cast("long") + F.col("_seq")).cast("string")).drop("_seq")
