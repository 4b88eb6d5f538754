import hashlib
import random
import struct
import unicodedata

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from starmart.llm import bpe, queries
from starmart.llm.pretokenize import SPLIT_PATTERN, split_batches, split_words
from tests.compare import assert_rows, create_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, read_rows, create_texts_df


def _build_reference_encoder(vocabulary):
    return tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def _assert_token_ids_match(spark, vocabulary, texts, **options):
    round_trip_df = bpe.decode(
        bpe.encode(create_texts_df(spark, texts), vocabulary, **options), vocabulary
    )
    encode = _build_reference_encoder(vocabulary)
    expected = [
        (doc_id, text, encode(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(round_trip_df, expected)


def test_digests_match_reference_encoder(spark, vocabulary, corpus_dir):
    encode = _build_reference_encoder(vocabulary)
    expected = []
    for row in read_rows(corpus_dir, "documents"):
        token_ids, text_bytes = encode(row["text"] or ""), (row["text"] or "").encode()
        packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
        digests = [
            hashlib.sha256(data).hexdigest() for data in (packed_ids, text_bytes)
        ]
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert_rows(queries.bpe_round_trip(spark, corpus_dir), expected)


@pytest.mark.parametrize("max_known_bytes", [0, 40, 2**20])
def test_token_ids_are_independent_of_word_cache_size(
    spark, vocabulary, max_known_bytes
):
    rng = random.Random(1)
    assigned_chars = [
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    whitespace_chars = [c for c in assigned_chars if c.isspace()]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1),
        generate_prose(1),
        "<|endoftext|> they'll I'M 1234567 '' 's",
    ]
    texts += [
        char * length for char in "a é=" for length in (2, 3, 124, 125, 126, 127, 900)
    ]
    texts += ["".join(rng.choices("etaoinshr", k=20_000))]
    texts += ["".join(rng.choices(assigned_chars, k=9000))]
    texts += ["".join(f"a {c}b{c}{c}c  {c} " for c in whitespace_chars)]
    _assert_token_ids_match(spark, vocabulary, texts, max_known_bytes=max_known_bytes)


def test_supports_arbitrary_merge_ranks_and_custom_split_pattern(spark):
    rng = random.Random(2)
    tokens = {bytes(rng.choices(b"ab", k=rng.randint(2, 6))): None for _ in range(60)}
    ranks = {
        token: rank
        for rank, token in enumerate([*map(bytes, zip(range(256))), *tokens])
    }
    texts = ["".join(rng.choices("aaabbb-", k=300)) for _ in range(20)]
    texts += ["".join(rng.choices("ab", k=length)) for length in range(100, 160)] + [""]
    _assert_token_ids_match(spark, bpe.Vocabulary(ranks, "([ab])+|-"), texts)


@settings(max_examples=300, deadline=None, database=None)
@example(["  ", "1", "", "a"])
@given(st.lists(st.text("ab1's. \n\t\xa0\u2003　é日…"), min_size=1, max_size=5))
def test_presplitting_on_spaces_matches_regex_pretokenization(texts):
    words = split_words(pa.array(["ignored", *texts])[1:])
    flat_words = words.distinct.take(words.numbers).cast(pa.string()).to_pylist()
    words_by_text = [
        flat_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert words_by_text == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_large_batches_are_split_into_chunks():
    batch = pa.record_batch({"text": ["x" * 2_500_000] * 4 + [""]})
    assert [len(chunk) for chunk in split_batches([batch, batch[:0]], "text")] == [
        1,
        2,
        2,
    ]


def test_invalid_utf8_bytes_are_replaced(spark, vocabulary):
    docs_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert bpe.encode(
        docs_df, vocabulary
    ).first().token_ids == _build_reference_encoder(vocabulary)("a\ufffdb")


def test_unknown_token_ids_are_replaced_with_placeholders(spark, vocabulary):
    token_ids_df = create_df(
        spark, "token_ids array<int>", [(None,), ([],), ([-1, None, 64, 60_000],)]
    )
    replacement = "\ufffd".encode()
    assert collect_sorted_rows(
        bpe.pack_token_ids(bpe.decode(token_ids_df, vocabulary), vocabulary, 2).drop(
            "token_ids"
        )
    ) == [
        (None, None),
        (b"", b""),
        (replacement * 2 + b"a" + replacement, b"\xff" * 4 + b"\x40\x00\xff\xff"),
    ]
