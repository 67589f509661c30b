"""Prefilter rows against a large key set with a Bloom filter, without shuffling them.

When its keys are too many to broadcast, a join shuffles whole rows even if few of them match. The
prefilter is a Bloom filter of the key hashes, built by an aggregation and broadcast as a table of
at most 32 MiB of bits. It has no false negatives, but an exact join must follow to remove false
positives. Beyond about 16 million keys it stops growing and the false positive rate rises instead.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.scratch import checkpointed

# Each key sets three bits in one 64-bit word of one block.
WORDS_PER_BLOCK = 16
KEYS_PER_BLOCK = 64
MOST_BLOCKS = 2**18

_BLOCK, _WORDS = "_sieve_block", "_sieve_words"


class HashPrefilter:
    """A blocked Bloom filter built from one column of non-null hashes with uniform low 48 bits."""

    def __init__(self, hashes_df: DataFrame):
        hashes_df = hashes_df.toDF("hash")
        hash_col = F.col("hash")
        num_keys = hashes_df.agg(F.approx_count_distinct(hash_col)).first()[0]
        self._size = min(max(math.ceil(num_keys / KEYS_PER_BLOCK), 1), MOST_BLOCKS)
        masks_df = hashes_df.select(*self._marks(hash_col)).toDF(_BLOCK, "word", "bits")
        words = (
            F.expr(f"bit_or(if(word = {n}, bits, 0L))") for n in range(WORDS_PER_BLOCK)
        )
        self._blocks = checkpointed(
            masks_df.groupBy(_BLOCK).agg(F.array(*words).alias(_WORDS))
        )

    def suspects(self, df: DataFrame, hash_col: Column) -> DataFrame:
        """Return all rows whose hash is in the filter, plus a few false positives."""
        return self._filter(df, hash_col, "left_semi")

    def cleared(self, df: DataFrame, hash_col: Column) -> DataFrame:
        """Return the complement of `suspects`, including all rows with a null hash."""
        return self._filter(df, hash_col, "left_anti")

    def _filter(self, df: DataFrame, hash_col: Column, how: str) -> DataFrame:
        block, word, mask = self._marks(hash_col)
        all_bits_set = F.col(_WORDS)[word].bitwiseAND(mask) == mask
        return df.join(
            F.broadcast(self._blocks), (block == F.col(_BLOCK)) & all_bits_set, how
        )

    def _marks(self, hash_col: Column) -> tuple[Column, Column, Column]:
        """Return the block index, word index and bitmask for a hash."""

        def extract_index(shift: int, modulus: int) -> Column:
            return F.pmod(F.shiftright(hash_col, shift), F.lit(modulus)).cast("int")

        one = F.lit(1).cast("bigint")
        bits = (
            F.call_function("shiftleft", one, extract_index(shift, 64))
            for shift in (0, 6, 12)
        )
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        return extract_index(22, self._size), extract_index(18, WORDS_PER_BLOCK), mask
