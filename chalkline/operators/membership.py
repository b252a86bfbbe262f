"""A bounded-size Bloom filter for ruling out keys that cannot have a given tag before a join.

The filter is blocked: all bits for a key are in one 64-bit word, so a single lookup
serves every tag. False positives are possible, but false negatives are not.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from chalkline.operators.sizing import estimate_size_bytes

# At 8 MB, the false positive rate is about 1 in 30 with eight million keys.
MIN_WORDS, MAX_WORDS = 1 << 10, 1 << 20
_BYTES_PER_WORD = 32
_BITS_PER_KEY = 4


def bloom_filter_word(members: DataFrame, key_col: str, tag_col: str) -> Column:
    """Build a Bloom filter of the (key, tag) pairs in ``members``; return the word for any row's ``key_col``."""
    n_words = min(
        max(estimate_size_bytes(members) // _BYTES_PER_WORD, MIN_WORDS), MAX_WORDS
    )
    word_index = pmod(xxhash64(key_col), lit(n_words))
    zero_words = members.sparkSession.range(n_words).select("id", lit(0))
    masks = members.select(
        word_index.alias("place"), _bloom_bit_mask(key_col, col(tag_col)).alias("word")
    ).union(zero_words)
    words = masks.groupBy("place").agg(bit_or("word").alias("word"))
    bloom_filter = words.agg(sort_array(collect_list(struct("place", "word")))["word"])
    return get(bloom_filter.scalar(), word_index.cast("int"))


def might_contain_tag(word_col: str, key_col: str, tag: str) -> Column:
    """Return whether the row's key might have ``tag``, given its ``bloom_filter_word`` in ``word_col``."""
    return bitwise_not(word_col).bitwiseAND(_bloom_bit_mask(key_col, lit(tag))) == 0


def _bloom_bit_mask(key_col: str, tag: Column) -> Column:
    # Shift amounts are taken modulo 64, so each one uses a different six bits of the hash.
    shifts = (shiftright(F.hash(key_col, tag), 6 * i) for i in range(_BITS_PER_KEY))
    one = lit(1).cast("bigint")
    return reduce(
        Column.bitwiseOR, (call_function("shiftleft", one, shift) for shift in shifts)
    )
