"""Bloom filter for pruning rows before a join on an ID, without shuffling them."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, get, isnotnull
from pyspark.sql.types import ArrayType

from fraudlens.schema import LONG, build_schema
from fraudlens.session import records_to_dataframe

#: Caps the filter sent to each task at 16 MB, a capacity of about 17 million IDs.
MAX_WORDS = 2**21

_IDS_PER_WORD = 8


def may_be_in(known: DataFrame, key: str) -> Column:
    """Test whether a row's integer ``key`` may occur in ``known``, with no false negatives.

    Uses a Bloom filter in which each ID sets three bits of one word. The false positive rate is
    about 4% and rises gradually beyond capacity, so an exact join must follow. Null keys never
    match. ``known`` is scanned eagerly, twice, and should be a materialized table.
    """
    words = np.zeros(min(known.count() // _IDS_PER_WORD + 1, MAX_WORDS), np.int64)
    hash_sql = f"xxhash64(try_cast(`{key}` AS BIGINT))"
    word_index = expr(f"int(shiftrightunsigned({hash_sql}, 18) % {len(words)})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_sql} >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )

    nonzero_words = (
        known.groupBy(word_index.alias("place"))
        .agg(bit_or(mask).alias("word"))
        .toArrow()
    )
    words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
    bloom_filter = records_to_dataframe(
        known.sparkSession, [{"words": words}], build_schema(words=ArrayType(LONG))
    )
    return isnotnull(key) & (
        get(bloom_filter.scalar(), word_index).bitwiseAND(mask) == mask
    )
