"""Quality rules, kept as a ledger of measurements and failure bits.

Reading the texts is the only costly step, and `build_ledger` does it once. A policy is a mask over
the stored bits, so trying another version, or asking what each rule costs, reads one integer per
document.
"""

import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from starmart.llm.frames import AliasedFrame, make_arrow_udf, to_utf8
from starmart.llm.words import STOP_WORDS

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_STOP_WORDS = frozenset(word.encode() for word in STOP_WORDS)
_CAPITALS = string.ascii_uppercase.encode()
_DIGITS_AND_PUNCTUATION = (string.digits + string.punctuation).encode()
_WHITESPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(
    range(0x80, 0xC0)
)
_BULLETS = tuple(mark.encode() for mark in ("- ", "* ", "•", "◦", "▪"))
_ELLIPSES = (b"...", "…".encode())


class TextMetrics(NamedTuple):
    """What is counted in a text. Lines are split at \\n, and only those with a word count.

    `word_chars` are the code points in words; of these `n_symbols` are one of `#*$%&|<>`,
    `n_capitals` A-Z, and `n_non_letters` ASCII digits or punctuation. `n_dup_lines` equal an
    earlier line. `n_repeat_words` lie in a three-word window that occurs more than once.
    """

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_capitals: int
    n_non_letters: int
    n_stop_words: int
    n_lines: int
    n_bullet_lines: int
    n_ellipsis_lines: int


@dataclass(frozen=True)
class Rule:
    """A SQL condition on the measurements. Its bit, 0 to 62, must never be given to another."""

    bit: int
    name: str
    fails_if: str

    def __post_init__(self):
        if not 0 <= self.bit <= 62:
            raise ValueError(f"rule {self.name} needs a bit from 0 to 62")


@dataclass(frozen=True)
class Policy:
    """A named choice of rules. A document is kept if it fails none of them."""

    version: str
    rules: tuple[Rule, ...]

    def rejects(self) -> Column:
        """Tell whether a ledger row fails the policy; an error if the ledger lacks a rule of it."""
        mask = _rule_bitmask(self.rules)
        complete = col("evaluated").bitwiseAND(mask) == mask
        stale = raise_error(
            f"the ledger lacks a rule of policy {self.version}: build it again"
        )
        return when(complete, col("failures").bitwiseAND(mask) != 0).otherwise(stale)


# Most thresholds are those of Rae et al., "Scaling language models", 2021, appendix A.
RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule(4, "repeated_lines", "n_dup_lines >= 5 AND 100 * n_dup_lines > 30 * n_lines"),
    Rule(5, "shouting", "100 * n_capitals > 50 * (word_chars - n_non_letters)"),
    Rule(6, "few_letters", "100 * n_non_letters > 30 * word_chars"),
    Rule(7, "no_stop_words", "n_stop_words < 2"),
    Rule(8, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(9, "cut_off_lines", "100 * n_ellipsis_lines > 30 * n_lines"),
)

BASE_POLICY = Policy("1", RULES[:2])
PROSE_POLICY = Policy("2", RULES)


def measure(text: bytes) -> TextMetrics:
    """Count everything that the rules look at, over a whole UTF-8 text."""

    def count(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return TextMetrics(
        n_words=len(words),
        word_chars=len(text) - count(_WHITESPACE_AND_CONTINUATION_BYTES),
        n_symbols=count(_SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_ngram_words(words),
        n_capitals=count(_CAPITALS),
        n_non_letters=count(_DIGITS_AND_PUNCTUATION),
        n_stop_words=sum(map(_STOP_WORDS.__contains__, map(bytes.lower, words))),
        n_lines=len(lines),
        n_bullet_lines=sum(line.lstrip().startswith(_BULLETS) for line in lines),
        n_ellipsis_lines=sum(line.rstrip().endswith(_ELLIPSES) for line in lines),
    )


def build_ledger(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text"
) -> DataFrame:
    """Add the `Measurements`, the bits of the rules `evaluated`, and those of their `failures`.

    Each row is judged by itself, so copies get equal entries. A null or empty text measures zero
    throughout, and is too short.
    """
    evaluated = lit(_rule_bitmask(rules)).cast("bigint")
    given = AliasedFrame(docs, text=text)
    measured = make_arrow_udf(
        measure, ", ".join(f"{name} bigint" for name in TextMetrics._fields)
    )
    # Unmarked, the function would move with any filter on its result, below an earlier shuffle.
    measured = measured.asNondeterministic()
    rows = given.rows.withColumn("measured", measured(to_utf8("text"))).select(
        "*", "measured.*"
    )
    bits = [when(expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules]
    failures = reduce(
        lambda left, right: left.bitwiseOR(right), bits, lit(0).cast("bigint")
    )
    measurements = {name: name for name in TextMetrics._fields}
    return given.restore(rows, **measurements, evaluated=evaluated, failures=failures)


def apply_policy(ledger: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add to a ledger the verdict `kept`, and the version of the `policy` that gave it."""
    return ledger.withColumns(
        {"kept": ~policy.rejects(), "policy": lit(policy.version)}
    )


def keep_good(
    docs: DataFrame, policy: Policy = PROSE_POLICY, text: str = "text"
) -> DataFrame:
    """The rows that a policy keeps, with their own columns only."""
    given = AliasedFrame(docs, text=text)
    return given.restore(
        build_ledger(given.rows, policy.rules).where(~policy.rejects())
    )


def compute_ablations(ledger: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """What each rule of a policy costs; an empty ledger gives no rows.

    Per `rule`: the documents that `failed` it, the documents and words that would be `regained`
    without it, and the mask of the other rules that all of its failures also fail.
    """
    failures = when(
        policy.rejects(), col("failures").bitwiseAND(_rule_bitmask(policy.rules))
    )
    patterns = ledger.groupBy(failures.otherwise(0).alias("failures")).agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = [
        struct(
            lit(rule.name).alias("rule"), lit(1 << rule.bit).cast("bigint").alias("bit")
        )
        for rule in policy.rules
    ]
    return (
        patterns.select("*", inline(array(*rules)))
        .groupBy("rule")
        .agg(
            expr("sum(if(failures & bit != 0, documents, 0)) AS failed"),
            expr("sum(if(failures = bit, documents, 0)) AS regained"),
            expr("sum(if(failures = bit, words, 0)) AS regained_words"),
            expr(
                "bit_and(failures ^ bit) FILTER (WHERE failures & bit != 0) AS covered_by"
            ),
        )
    )


def _rule_bitmask(rules: Sequence[Rule]) -> int:
    bits = {rule.bit for rule in rules}
    if len(bits) < len(rules):
        raise ValueError("two rules share a bit")
    return sum(1 << bit for bit in bits)


def _count_repeated_ngram_words(words: list[bytes]) -> int:
    windows = list(zip(*[words[offset:] for offset in range(_REPEAT_WINDOW)]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    repeated = np.fromiter(map(counts.__getitem__, windows), np.int64) > 1
    return int(np.count_nonzero(np.convolve(repeated, np.ones(_REPEAT_WINDOW))))
