"""Many-to-one joins for skewed join keys or low match rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions import clock

NUM_SALTS = 32
SALT_MASK = "_salt_mask"

# Size of the bitmap broadcast by split_join_candidates, in 64-bit words.
_BITMAP_WORDS = 2**19


def _salt(salt_by: Column | str) -> Column:
    return F.pmod(F.hash(salt_by), F.lit(NUM_SALTS))


def _salt_bit(salt_by: Column | str) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), _salt(salt_by))


def salt_mask_agg(salt_by: Column | str) -> Column:
    """Aggregate a bitmask of the salts that a key's rows use in :func:`join_salted`."""
    return F.bit_or(_salt_bit(salt_by)).alias(SALT_MASK)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``keys``, salting the join key with a hash of ``salt_by``.

    A hot key is spread over ``NUM_SALTS`` shuffle partitions, which adaptive query execution
    splits further if they are still large. Each lookup row is replicated once per salt. A
    lookup aggregated from ``df`` should include :func:`salt_mask_agg`; its rows are then
    replicated only for the salts in use, avoiding overhead for low-volume keys.
    """
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    if SALT_MASK in lookup.columns:
        salted_lookup = salted_lookup.where(F.bit_get(SALT_MASK, "_salt") == 1).drop(
            SALT_MASK
        )
    return (
        df.withColumn("_salt", _salt(salt_by))
        .join(salted_lookup, [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_periods(
    readings: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    is_busy: Column | None,
    how: str,
) -> DataFrame:
    """Join readings to a lookup with one row per home and short period, salting only skewed homes.

    Other homes have few readings per period, so their lookup rows need no replication.
    """
    if is_busy is None:
        return readings.join(lookup, list(keys), how)
    salt_mask = F.when(is_busy, 2**NUM_SALTS - 1).otherwise(_salt_bit(F.lit(None)))
    salt_by = F.when(is_busy, F.col("ts"))
    return join_salted(
        readings, lookup.withColumn(SALT_MASK, salt_mask), keys, salt_by, how
    )


def split_join_candidates(
    df: DataFrame, others: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a key in ``others`` and rows that cannot.

    Only the candidates need to be shuffled for a join. As in a Bloom filter, each key in
    ``others``, with timestamps truncated to the day, sets a bit in a fixed-size bitmap. A
    saturated bitmap only causes more false positives.
    """
    key_types = {key: df.schema[key].dataType for key in keys}
    hash_cols = [
        (
            clock.date_of(F.col(key).cast(data_type))
            if data_type.typeName().startswith("timestamp")
            else F.col(key).cast(data_type)
        )
        for key, data_type in key_types.items()
    ]
    bit_index = F.pmod(F.xxhash64(*hash_cols), F.lit(64 * _BITMAP_WORDS))
    word_index = F.shiftright(bit_index, 6).alias("_word")
    bit_offset = (bit_index % 64).cast("int")
    word_bits = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
    ).alias("_bits")
    joined_df = df.select("*", word_index).join(
        F.broadcast(others.groupBy(word_index).agg(word_bits)), "_word", "left"
    )
    is_candidate = F.bit_get(F.coalesce("_bits", F.lit(0)), bit_offset) == 1
    return joined_df.where(is_candidate).select(*df.columns), joined_df.where(
        ~is_candidate
    ).select(*df.columns)


def join_prefiltered(
    df: DataFrame, others: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a ``left`` or ``anti`` join, shuffling only candidates from :func:`split_join_candidates`.

    Both sides are scanned twice. ``others`` is never broadcast, because its keys take far more
    space in memory than on disk.
    """
    candidates_df, unmatched_df = split_join_candidates(df, others, keys)
    joined_df = candidates_df.join(others.hint("merge"), list(keys), how)
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
