"""Use a Bloom filter to separate out stored rows that a batch cannot affect, without shuffling them.

A large batch has too many keys to broadcast, but a Bloom filter of them is small. Each key sets a few bits in one
slot, which also stores the minimum timestamp of its keys. The filter allows false positives but no false negatives,
so it only affects how many rows the exact join has to process.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.basic import column, quoted

# Caps the broadcast size. Past this limit, slots hold more keys and the false positive rate increases.
MAX_SLOTS = 2**21
_KEYS_PER_SLOT = 8
_BITS_PER_KEY = 4

# Materializes and returns a DataFrame that is read more than once.
MaterializeFn = Callable[[DataFrame], DataFrame]


def split_affected_rows(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    time_column: str,
    end_time: Column,
    save: MaterializeFn,
) -> tuple[DataFrame, DataFrame]:
    """Split the stored rows into those ``batch`` may affect and those it definitely does not.

    A row is affected if the batch contains its key with ``time_column`` at or before the row's ``end_time`` (null
    means open-ended). Both inputs must have the key and time columns, which must be non-null in the batch.
    """
    *key_fields, time_field = stored.select(*map(quoted, [*keys, time_column])).schema
    # Equal keys only hash to the same value if their types match and no collation treats distinct strings as equal.
    hashable_fields = [
        field
        for field in key_fields
        if " collate " not in field.dataType.simpleString()
    ]
    key_hash = F.xxhash64(
        F.lit(0),
        *(column(field.name).try_cast(field.dataType) for field in hashable_fields)
    )
    key_count = batch.agg(F.approx_count_distinct(key_hash)).first()[0]
    slot = F.pmod(key_hash, F.lit(min(key_count // _KEYS_PER_SLOT + 1, MAX_SLOTS)))
    mask = _bloom_bit_mask(key_hash)

    min_time = F.min(column(time_column).try_cast(time_field.dataType))
    bloom_df = save(
        batch.groupBy(slot.alias("_slot")).agg(
            F.bit_or(mask).alias("_slot_bits"), min_time.alias("_slot_since")
        )
    )
    might_contain_key = (slot == bloom_df["_slot"]) & (
        bloom_df["_slot_bits"].bitwiseAND(mask) == mask
    )
    is_candidate = might_contain_key & (
        end_time.isNull() | (end_time >= bloom_df["_slot_since"])
    )
    candidate_df, unaffected_df = (
        stored.join(F.broadcast(bloom_df), is_candidate, how)
        for how in ("left_semi", "left_anti")
    )
    return candidate_df, unaffected_df


def _bloom_bit_mask(key_hash: Column) -> Column:
    """Build a key's 64-bit slot mask, deriving each bit position from six of the hash's upper bits."""
    offsets = (
        F.shiftright(key_hash, 58 - 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_KEY)
    )
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", F.expr("1L"), offset) for offset in offsets),
    )
