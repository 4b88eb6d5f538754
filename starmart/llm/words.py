"""Word counts, shingle hashes and stop words. Words are delimited by ASCII whitespace."""

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from starmart.functions.columns import ColumnOrName

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Same seed as Spark's xxhash64, so hashes computed in Python and SQL match.
HASH_SEED = 42

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about after all also an and are as at be been but by can for from had has have he her his i
    if in is it its not of on or our she so that the their there they this to was we were when which
    who will with would you

    aber als am auch auf aus bei das dass dem den der des die ein eine einer er es für hat ich im
    ist mit nach nicht oder sich sie sind um und von war werden wie wir wird zu

    à au aux avec ce cette dans de des du elle en est et il je la le les mais ne nous ou par pas
    plus pour que qui se son sont sur un une vous

    al como con del el este fue ha las lo los más no o para pero por si sin su sus una y
    """.split())


def word_count(text: ColumnOrName) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the unsigned XXH64 hash of each ASCII-lowercased, space-joined word shingle.

    Text with fewer than `shingle_size` words yields one shingle; text with no words yields none.
    """
    words = text.lower().split()
    shingles = zip(*[words[offset:] for offset in range(min(shingle_size, len(words)))])
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    return np.fromiter(hashes, np.uint64)
