"""Pre-tokenize batches of text into words that a tokenizer encodes independently."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Standard byte-level BPE split pattern: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of bytes that never start a whitespace character in UTF-8.
_NEVER_SPACE = ~np.isin(np.arange(256), [*b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"])

# Intermediate arrays use about 40 times as much memory as the batch's text.
_BYTES_PER_BATCH = 2**22


class WordBatch(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    `numbers[offsets[i]:offsets[i + 1]]` holds the words of text i as indices into `distinct`.
    """

    distinct: pa.BinaryArray
    numbers: np.ndarray
    offsets: np.ndarray


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds a few megabytes of text, plus at most one long text."""
    for batch in batches:
        batch_ids = (
            pc.binary_length(batch[column]).to_numpy().cumsum() // _BYTES_PER_BATCH
        )
        starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
        for start, end in pairwise([*starts, len(batch)]):
            yield batch[start:end]
            pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> WordBatch:
    """Find all matches of `pattern` in `texts`, which must be non-null, valid UTF-8.

    With the default pattern, a space followed by non-whitespace always starts a word. Texts are
    split there first, so the slow regex runs at most once per distinct chunk.
    """
    compiled = regex.compile(pattern)
    if pattern != SPLIT_PATTERN:
        matches = (
            [match[0] for match in compiled.finditer(text)]
            for text in texts.to_pylist()
        )
        word_lists = pa.array(matches, pa.list_(pa.binary()), size=len(texts))
        words = word_lists.flatten().dictionary_encode()
        return WordBatch(
            words.dictionary, words.indices.to_numpy(), word_lists.offsets.to_numpy()
        )

    chunks, chunk_offsets = _split_chunks(texts)
    distinct = chunks.dictionary
    needs_split = ~pc.match_substring_regex(distinct, r"\A ?\pL+\z").to_numpy(
        zero_copy_only=False
    )
    unsplit = pa.ListArray.from_arrays(np.arange(len(distinct) + 1), distinct)
    split = pa.array(
        list(map(compiled.findall, distinct.filter(needs_split).to_pylist())),
        unsplit.type,
    )
    indices = np.where(
        needs_split, len(distinct) + needs_split.cumsum() - 1, np.arange(len(distinct))
    )
    words_by_chunk = pa.concat_arrays([unsplit, split]).take(indices)

    words = words_by_chunk.flatten().cast(pa.binary()).dictionary_encode()
    word_ids = pa.ListArray.from_arrays(words_by_chunk.offsets, words.indices).take(
        chunks.indices
    )
    offsets = word_ids.offsets.to_numpy()[chunk_offsets]
    return WordBatch(words.dictionary, word_ids.flatten().to_numpy(), offsets)


def _split_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded chunks in order, and the index of each text's first chunk."""
    joined = b"".join(texts.cast(pa.binary()).to_pylist())
    text_offsets = np.append(0, pc.binary_length(texts).to_numpy().cumsum())
    data = np.frombuffer(joined, np.uint8)
    is_chunk_start = np.zeros(len(joined) + 1, bool)
    is_chunk_start[:-2] = (data[:-1] == ord(" ")) & _NEVER_SPACE[data[1:]]
    # Ignore the lookahead at a text's last byte, since the next byte belongs to another text.
    is_chunk_start[text_offsets - 1] = False
    is_chunk_start[text_offsets] = True
    offsets = np.flatnonzero(is_chunk_start).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(joined)
    )
    return chunks.dictionary_encode(), offsets.searchsorted(text_offsets)
