import random
from statistics import fmean

import numpy as np
import pytest

from starmart.llm.minhash import MinHasher, as_hex, with_fingerprints
from starmart.llm.words import shingle_hashes
from tests.compare import create_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, create_texts_df


def _jaccard(left, right):
    a, b = ({*zip(*[text.split()[i:] for i in range(5)])} for text in (left, right))
    return len(a & b) / len(a | b)


def _estimate_similarities(spark, hasher, pairs):
    df = create_df(spark, "a string, b string", pairs)
    fingerprints = df.select(
        hasher.fingerprint("a").alias("a"), hasher.fingerprint("b").alias("b")
    )
    return [
        value for (value,) in fingerprints.select(hasher.likeness("a", "b")).collect()
    ]


@pytest.mark.parametrize("bits, bins", [(1, 1024), (4, 256), (16, 256)])
@pytest.mark.parametrize("length", [14, 100, 3000])
def test_estimates_are_unbiased_regardless_of_empty_bins(spark, bits, bins, length):
    rng, pairs = random.Random(length), []
    for _ in range(150):
        words = [f"w{rng.getrandbits(30)}" for _ in range(2 * length)]
        shift = rng.randrange(length // 2)
        pairs.append(
            (" ".join(words[:length]), " ".join(words[shift : shift + length]))
        )
    estimates = _estimate_similarities(spark, MinHasher(bins=bins, bits=bits), pairs)
    errors = [estimate - _jaccard(*pair) for estimate, pair in zip(estimates, pairs)]
    assert (
        abs(fmean(errors)) < 0.012 and fmean(error**2 for error in errors) ** 0.5 < 0.05
    )


def test_unrelated_texts_have_low_similarity_even_when_short(spark):
    pairs = [(f"a{n}", f"b{n}") for n in range(200)] + [
        ("", generate_prose(1)),
        (generate_prose(1), generate_prose(2)),
    ]
    estimates = _estimate_similarities(spark, MinHasher(), pairs)
    assert min(estimates) >= 0 and max(estimates) < 0.08


def test_similarity_ignores_case_and_whitespace_and_handles_empty_text(spark):
    pairs = [(text, text) for text in EDGE_CASE_TEXTS] + [
        (None, " "),
        ("A  b\nc", "a b c"),
    ]
    assert _estimate_similarities(spark, MinHasher(), pairs) == [1.0] * len(pairs)


def test_densification_keeps_bin_minima_and_fills_empty_bins_evenly():
    hashes = shingle_hashes(generate_prose(1, sentences=1, words=12).encode(), 5)
    minima = MinHasher()._bin_minima(hashes)
    assert all(minima[value >> 56] <= value for value in hashes.tolist())
    values, counts = np.unique(minima, return_counts=True)
    assert set(values) <= set(hashes) and counts.min() > 15


def test_long_text_is_not_truncated(spark):
    prefix = generate_prose(1, sentences=10_000)
    (estimate,) = _estimate_similarities(
        spark,
        MinHasher(),
        [(prefix, f"{prefix} {generate_prose(2, sentences=10_000)}")],
    )
    assert 0.4 < estimate < 0.6


def test_fingerprints_have_fixed_length(spark):
    rows = (
        with_fingerprints(create_texts_df(spark, EDGE_CASE_TEXTS))
        .select(as_hex("fingerprint"))
        .collect()
    )
    assert {len(bytes.fromhex(hex_digits)) for (hex_digits,) in rows} == {128}
    assert with_fingerprints(create_texts_df(spark, [])).isEmpty()
