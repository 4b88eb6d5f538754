"""Removing passages that occurred before, by sliding spans of sentences.

Every span is hashed, and one aggregation over the corpus finds where each hash occurs first. The
winners are joined back to their documents, and all other spans are thereby repeats. Occurrences
are reduced before the shuffle and never joined on their hash, so a passage that stands in a third
of all documents costs less than as many distinct ones.
"""

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, expr, posexplode, struct

from starmart.llm.frames import AliasedFrame, document_key, make_arrow_udf, to_utf8
from starmart.operators.joins import lookup

# Each alternative begins with a fixed byte, which lets the search skip all others quickly.
_AFTER_MARK = r"""(?:["')\]]|”|’|»)*\s"""
_ENDINGS = [*(re.escape(mark) + _AFTER_MARK for mark in ".!?…"), *"\n。！？"]
_SENTENCE_END = re.compile(rf"(?:{'|'.join(_ENDINGS)})\s*".encode())
_SPACED_WORD = re.compile(rb"\s*\S+\s*")
_DEDUP_RESULT_SCHEMA = "text binary, n_sentences bigint, removed_sentences bigint, removed array<array<bigint>>"

# Scripts that use no spaces are credited with one word for so many bytes.
_BYTES_PER_WORD = 12

# A sentence of more words than the first number is cut into clauses of at most the second.
_RUN_ON_WORDS, _CLAUSE_WORDS = 50, 12


@dataclass(frozen=True)
class SpanRule:
    """Which runs of sentences are long enough not to recur by chance.

    A span is a run of at least `sentences` sentences and `min_words` words, or a run of any number
    of sentences with at least `long_words` words. A sentence ends at a line break, or at a full
    stop, question or exclamation mark before white space. Where over 50 words pass without one, as
    in a transcript, they are cut into clauses that count as sentences. With the default sizes, any
    stretch of over 50 such words holds a span, whatever stands around it.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 40

    def __post_init__(self):
        if min(self.sentences, self.min_words, self.long_words) < 1:
            raise ValueError("a span needs at least one sentence and one word")

    def spans(self, sentences: list[bytes]) -> list[tuple[int, int]]:
        """The shortest span that starts, and the shortest that ends, at each sentence.

        These cover every longer span, so no longer one needs a hash of its own.
        """
        words = [0, *accumulate(map(_estimate_word_count, sentences))]
        found = set()
        for at, before in enumerate(words):
            full = max(at + self.sentences, bisect_left(words, before + self.min_words))
            end = min(full, bisect_left(words, before + self.long_words))
            if end < len(words):
                found.add((at, end))
            full = min(
                at - self.sentences, bisect_right(words, before - self.min_words) - 1
            )
            start = max(full, bisect_right(words, before - self.long_words) - 1)
            if start >= 0:
                found.add((start, at))
        return sorted(found)

    def hashes(self, text: bytes) -> list[bytes]:
        """A 128-bit hash of each span of a text, in order."""
        sentences = _normalize_whitespace(split_sentences(text))
        runs = (b" ".join(sentences[start:end]) for start, end in self.spans(sentences))
        return list(map(xxhash.xxh3_128_digest, runs))

    def cut(self, text: bytes, first_spans: list[int] | None) -> tuple:
        """Remove the sentences of all spans but those with the given positions."""
        sentences = split_sentences(text)
        first = set(first_spans or ())
        repeated = [False] * len(sentences)
        for position, (start, end) in enumerate(
            self.spans(_normalize_whitespace(sentences))
        ):
            if position not in first:
                repeated[start:end] = [True] * (end - start)
        if not any(repeated):
            return None, len(sentences), 0, []
        rest, removed = _remove_repeated_sentences(sentences, repeated)
        return rest, len(sentences), sum(repeated), removed


def split_sentences(text: bytes) -> list[bytes]:
    """The sentences, each with the white space after it. Joined, they give a text with a word."""
    indent = len(text) - len(text.lstrip())
    if indent == len(text):
        return []
    ends = [match.end() for match in _SENTENCE_END.finditer(text, indent)]
    sentences = (
        text[start:end] for start, end in pairwise([0, *ends, len(text)]) if start < end
    )
    return [clause for sentence in sentences for clause in _split_clauses(sentence)]


def remove_repeated_spans(
    docs: DataFrame,
    rule: SpanRule = SpanRule(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cut from each text the sentences in spans that occurred earlier, in it or another document.

    Spans are compared exactly, but for the kind and amount of white space. Every row is returned,
    with `n_sentences`, `removed_sentences` and `removed_spans`: the `start` and `end` of each
    removed stretch, in code points of the original text. A text without repeats, null and empty
    ones included, is unchanged; one that holds nothing else becomes empty. Rows with the same id
    and text are one document, and get the same result.
    """
    given = AliasedFrame(docs, id=doc_id, text=text)
    rows = given.rows.withColumn("key", document_key())
    hashes = make_arrow_udf(rule.hashes, "array<binary>")(to_utf8("text"))
    first_spans = (
        rows.select("key", posexplode(hashes).alias("position", "hash"))
        .groupBy("hash")
        .agg(F.min(struct("key", "position")).alias("first"))
        .groupBy("first.key")
        .agg(collect_list("first.position").alias("first_spans"))
    )
    # Unmarked, the function would be copied into any later filter on its result, and run twice.
    cut = make_arrow_udf(rule.cut, _DEDUP_RESULT_SCHEMA).asNondeterministic()(
        to_utf8("text"), "first_spans"
    )
    rows = lookup(rows, first_spans, ["key"]).withColumn("cut", cut)
    return given.restore(
        rows.withColumn("text", coalesce(col("cut.text").cast("string"), "text")),
        n_sentences="cut.n_sentences",
        removed_sentences="cut.removed_sentences",
        removed_spans=expr(
            "transform(cut.removed, at -> struct(at[0] AS start, at[1] AS end))"
        ),
    )


def _split_clauses(sentence: bytes) -> list[bytes]:
    """Cut a run-on sentence after the word of least hash in every window of words.

    A cut depends on nearby words alone, so a passage is cut alike wherever it stands.
    """
    if (
        len(sentence) <= 2 * _RUN_ON_WORDS
        or len(words := sentence.split()) <= _RUN_ON_WORDS
    ):
        return [sentence]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
    least = sliding_window_view(hashes, _CLAUSE_WORDS).argmin(axis=1)
    cuts = sorted({0, *(least + np.arange(1, len(least) + 1)).tolist(), len(words)})
    spaced = _SPACED_WORD.findall(sentence)
    return [b"".join(spaced[start:end]) for start, end in pairwise(cuts)]


def _normalize_whitespace(sentences: list[bytes]) -> list[bytes]:
    return [b" ".join(sentence.split()) for sentence in sentences]


def _estimate_word_count(sentence: bytes) -> int:
    return max(sentence.count(b" ") + 1, len(sentence) // _BYTES_PER_WORD)


def _remove_repeated_sentences(
    sentences: list[bytes], repeated: list[bool]
) -> tuple[bytes, list[list[int]]]:
    """The text of the other sentences, and the bounds of each stretch of repeated ones."""
    kept, removed, start = [], [], 0
    for goes, run in groupby(zip(repeated, sentences), key=lambda pair: pair[0]):
        stretch = b"".join(sentence for _, sentence in run)
        end = start + len(stretch.decode(errors="replace"))
        if not goes:
            kept.append(stretch)
        else:
            removed.append([start, end])
            # Lines that were apart stay apart.
            if kept and b"\n" in stretch and not kept[-1].endswith(b"\n"):
                kept[-1] = kept[-1].rstrip() + b"\n"
        start = end
    rest = b"".join(kept)
    return rest.rstrip() if repeated[-1] else rest, removed
