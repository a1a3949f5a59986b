"""Filter a wide table by key with semi and anti joins that avoid shuffling non-matching rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from postlens.operators import lookups
from postlens.storage import materialise

# At 64 bits per slot, eight million keys give a false positive rate of about 1 in 30.
FILTER_SLOTS = 1 << 20


class KeySet:
    """A materialised set of join keys, matched against the columns of the same names in other tables.

    Small key sets are broadcast. For larger ones, a blocked Bloom filter of at most ``FILTER_SLOTS`` rows is broadcast,
    and only rows that pass it are shuffled for an exact join. A saturated filter passes more rows but does not affect
    results. Duplicate keys are allowed. As in any join, null keys never match, but null fields inside a struct do.
    """

    def __init__(self, keys: DataFrame) -> None:
        self._keys = materialise(keys)
        self._columns = keys.columns
        self._filter = None
        if self._keys.count() > lookups.MAX_BROADCAST_ROWS:
            slot, mask = self._place()
            self._filter = materialise(
                self._keys.groupBy(slot.alias("_slot")).agg(bit_or(mask).alias("_bits"))
            )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        if self._filter is None:
            return df.join(broadcast(self._keys), self._columns, "left_semi")
        return self._sift(df, passing=True).join(self._keys, self._columns, "left_semi")

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set. Scans ``df`` twice when the Bloom filter is used."""
        if self._filter is None:
            return df.join(broadcast(self._keys), self._columns, "left_anti")
        false_positives = self._sift(df, passing=True).join(
            self._keys, self._columns, "left_anti"
        )
        return false_positives.unionByName(self._sift(df, passing=False))

    def _sift(self, df: DataFrame, passing: bool) -> DataFrame:
        slot, mask = self._place()
        might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        joined = df.join(broadcast(self._filter), slot == col("_slot"), "left")
        return joined.filter(might_contain == passing).drop("_slot", "_bits")

    def _place(self) -> tuple[Column, Column]:
        """Return a key's Bloom filter slot and a mask of the four bits that it sets."""
        key_hash = xxhash64(*self._columns)
        one = lit(1).cast("bigint")
        mask = lit(0)
        for shift in (32, 38, 44, 50):
            position = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(call_function("shiftleft", one, position))
        return pmod(key_hash, lit(FILTER_SLOTS)), mask
