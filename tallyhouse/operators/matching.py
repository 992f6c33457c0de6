"""Split a large table by whether its keys exist in another, using a Bloom filter to minimise shuffling."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallyhouse.operators.joins import join_null_safe
from tallyhouse.sources.scratch import Scratch

FILTER_WORDS = 1 << 20
"""Maximum size of the broadcast Bloom filter, in 64-bit words. Does not affect which rows match."""


def split_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    scratch: Scratch,
    filter_words: int = FILTER_WORDS,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split `df` into matches, Bloom filter false positives, and rows pruned by the filter.

    Matching is null-safe and uses all columns of `keys_df`. The filter is built from the key hashes present on both
    sides, which shuffles only hashes. Rows that pass it are joined on the actual keys; pruned rows are never shuffled.
    """
    key_hash = xxhash64(*keys_df.columns).alias("_digest")
    word_index = expr(f"pmod(shiftright(_digest, 6), {filter_words})").alias("_word")
    shared_hashes = df.select(key_hash).join(
        keys_df.select(key_hash).distinct(), "_digest", "left_semi"
    )
    bloom = scratch.keep(
        shared_hashes.groupBy(word_index).agg(
            expr("bit_or(shiftleft(1L, int(_digest & 63))) AS _bits")
        )
    )
    may_match = expr("bit_get(_bits, int(_digest & 63)) <=> 1")

    def with_bloom_bits(side_df: DataFrame) -> DataFrame:
        return (
            side_df.select("*", key_hash)
            .select("*", word_index)
            .join(broadcast(bloom), "_word", "left")
        )

    temp_cols = ("_digest", "_word", "_bits", "_is_match")
    candidates, pruned = (
        with_bloom_bits(df).where(condition).drop(*temp_cols)
        for condition in (may_match, ~may_match)
    )
    lookup = (
        with_bloom_bits(keys_df)
        .where(may_match)
        .drop(*temp_cols)
        .distinct()
        .withColumn("_is_match", lit(True))
    )
    joined = scratch.keep(join_null_safe(candidates, lookup, keys_df.columns, "left"))
    matches, false_positives = (
        joined.where(condition).drop(*temp_cols)
        for condition in ("_is_match", "_is_match IS NULL")
    )
    return matches, false_positives, pruned


def split_by_groups(
    df: DataFrame,
    groups_df: DataFrame,
    scratch: Scratch,
    filter_words: int = FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into matched and unmatched rows, using null-safe equality on all columns of `groups_df`.

    Intended for keys with many rows each. A plain join shuffles every row once the groups are too large to broadcast.
    Instead, each group sets three bits in a bounded Bloom filter. The few false positives are identified among the
    distinct keys, and rows are joined only to those. Even if they cannot be broadcast, pruned rows are not shuffled.
    """
    join_keys = groups_df.columns
    key_hash = xxhash64(*join_keys)
    word_index = pmod(shiftright(key_hash, 18), lit(filter_words))
    bit_positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int") for offset in (0, 6, 12)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", expr("1L"), pos) for pos in bit_positions),
    )
    bloom = broadcast(
        scratch.keep(
            groups_df.groupBy(word_index.alias("_word")).agg(
                bit_or(mask).alias("_bits")
            )
        )
    )
    may_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)

    candidates, pruned = (
        df.join(bloom, may_match, how) for how in ("left_semi", "left_anti")
    )
    false_positive_keys = scratch.keep(
        join_null_safe(
            candidates.select(*join_keys).distinct(), groups_df, join_keys, "left_anti"
        )
    )
    if false_positive_keys.isEmpty():
        return candidates, pruned
    matches, false_positives = (
        join_null_safe(candidates, false_positive_keys, join_keys, how)
        for how in ("left_anti", "left_semi")
    )
    return matches, pruned.unionByName(false_positives)
