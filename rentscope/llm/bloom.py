"""Bloom filters that Spark builds in parallel and sends to all executors, with a bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each row, and the fewest and most bits of a filter, which the driver sends to all executors.
BITS_A_ROW, FEWEST_BITS, MOST_BITS = 8, 1 << 16, 1 << 29
#: Bits of one stretch of the filter, which one group merges.
STRETCH = 1 << 16


def bits_of(hashes: np.ndarray, n_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that stand for each 64-bit hash."""
    both = hashes.astype(np.int64).view(np.uint64)
    return both & np.uint64(n_bits - 1), both >> np.uint64(32) & np.uint64(n_bits - 1)


def bits_set(hashes: DataFrame, n_bits: int, times: int) -> np.ndarray:
    """The filter's bits that one row has set, or two rows, packed into bytes.  ``hashes`` has the column ``hash``."""

    def positions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [np.concatenate(bits_of(b["hash"].to_numpy(), n_bits)) for b in batches]
        if held:
            at, found = np.unique(np.concatenate(held), return_counts=True)
            at = np.repeat(at, np.minimum(found, times))
            stretch, starts = np.unique(at // STRETCH, return_index=True)
            parts = np.split((at % STRETCH).astype("<u2"), starts[1:])
            yield pd.DataFrame({"stretch": stretch.astype(np.int32), "at": [p.tobytes() for p in parts]})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        found = np.bincount(np.frombuffer(b"".join(rows["at"]), "<u2"), minlength=min(STRETCH, n_bits))
        return pd.DataFrame({"stretch": rows["stretch"][:1], "bits": [np.packbits(found >= times, bitorder="little").tobytes()]})

    stretches = hashes.select("hash").mapInPandas(positions, "stretch int, at binary").groupBy("stretch")
    out = np.zeros(n_bits // 8, np.uint8)
    for row in stretches.applyInPandas(merge, "stretch int, bits binary").collect():  # n_bits / 8 bytes in all
        out[row["stretch"] * STRETCH // 8 :][: STRETCH // 8] = np.frombuffer(row["bits"], np.uint8)
    return out


def hash_test(hashes: DataFrame, times: int, most_bits: int = MOST_BITS):
    """A column function that is true for every hash that ``hashes`` holds so many times, once or twice, and for few others."""
    wanted = max(FEWEST_BITS, BITS_A_ROW * hashes.count())
    n_bits = min(1 << (wanted - 1).bit_length(), most_bits)
    bits = hashes.sparkSession.sparkContext.broadcast(bits_set(hashes, n_bits, times))

    @F.pandas_udf("boolean")
    def maybe(batch: pd.Series) -> pd.Series:
        found = np.ones(len(batch), bool)
        for at in bits_of(batch.to_numpy(), n_bits):
            found &= (bits.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return pd.Series(found)

    return maybe
