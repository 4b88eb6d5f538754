import random

from starmart.llm import queries
from starmart.llm.repeated_spans import SpanRule, remove_repeated_spans, split_sentences
from tests.compare import assert_rows, create_df, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, read_rows, create_texts_df


def _remove_repeated_spans(spark, texts, rule=SpanRule()):
    result = remove_repeated_spans(create_texts_df(spark, texts).repartition(5), rule)
    return result.orderBy("doc_id").collect()


def test_matches_brute_force_span_comparison(spark):
    rng = random.Random(1)
    pool = ["a.", "b.", "c c.", "d d d.", "e e e e e.", "f f f f f f f f f."]
    docs = [
        rng.choices(pool, [9, 9, 6, 4, 2, 1], k=rng.randint(0, 14)) for _ in range(80)
    ]
    seen, expected = set(), []
    for sentences in docs:
        removed_indices = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = " ".join(sentences[start:end])
                if span in seen and len(span.split()) >= (6 if end - start >= 3 else 8):
                    removed_indices.update(range(start, end))
                seen.add(span)
        remaining = [
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        ]
        expected.append((" ".join(remaining), len(removed_indices)))
    rows = _remove_repeated_spans(
        spark, map(" ".join, docs), SpanRule(3, min_words=6, long_words=8)
    )
    assert [(row.text, row.removed_sentences) for row in rows] == expected


def test_keeps_first_occurrence_of_passage(spark):
    passage = generate_prose(0, sentences=6)
    a = "Ünï " + generate_prose(1)
    b = generate_prose(2)
    c = generate_prose(3)
    spaced = passage.replace(" ", " \t")
    rows = _remove_repeated_spans(
        spark,
        [f"{c}\n{passage}", f"{a} {spaced}\n{b}", passage, f"{generate_prose(4)} " * 2],
    )
    assert [row.text for row in rows] == [
        f"{c}\n{passage}",
        f"{a}\n{b}",
        "",
        generate_prose(4),
    ]
    assert rows[1].removed_spans == [(len(a) + 1, len(a) + len(spaced) + 2)]


def test_deduplicates_long_unpunctuated_passage_but_not_short_phrases(spark):
    unpunctuated = generate_prose(0, sentences=1, words=55).rstrip(".")
    phrases = "Yes. No. Thank you. Bye."
    texts = [
        f"{unpunctuated}\n{phrases}",
        f"{generate_prose(1)}\n{phrases}\n{generate_prose(2)}\n{unpunctuated}",
    ]
    assert (
        _remove_repeated_spans(spark, texts)[1].text
        == f"{generate_prose(1)}\n{phrases}\n{generate_prose(2)}"
    )


def test_detects_duplicate_passage_at_any_offset_in_unpunctuated_text(spark):
    def make_words(prefix, count):
        return [f"{prefix}-{position}" for position in range(count)]

    docs = [
        make_words(f"before{n}", n % 17)
        + make_words(f"shared{n // 2}", 51)
        + make_words(f"after{n}", n % 23)
        for n in range(400)
    ]
    rows = _remove_repeated_spans(spark, map(" ".join, docs))
    assert [row.text.split() for row in rows[::2]] == docs[::2]
    for row, original in zip(rows[1::2], docs[1::2]):
        removed_words = set(original) - set(row.text.split())
        assert len(removed_words) >= 28 and all(
            word.startswith("shared") for word in removed_words
        )


def test_splits_long_sentence_into_clauses_losslessly():
    text = (
        " \t"
        + generate_prose(1, sentences=1, words=5000).replace(" the ", "  thé\t")
        + " \n"
    ).encode()
    clauses = split_sentences(text)
    assert b"".join(clauses) == text
    assert {len(clause.split()) for clause in clauses} == set(range(1, 13))
    assert len(split_sentences(generate_prose(1, sentences=2, words=50).encode())) == 2


def test_keeps_one_copy_of_heavily_duplicated_passage(spark, nothing_is_small):
    passage = generate_prose("hot")
    rows = _remove_repeated_spans(
        spark, [f"{generate_prose(seed, 2)}\n{passage}" for seed in range(600)]
    )
    assert [row.text for row in rows[1:]] == [
        generate_prose(seed, 2) for seed in range(1, 600)
    ]
    assert rows[0].removed_sentences == 0


def test_edge_case_texts_are_unchanged(spark):
    assert [
        row.text for row in _remove_repeated_spans(spark, EDGE_CASE_TEXTS)
    ] == EDGE_CASE_TEXTS


def test_duplicate_rows_get_same_result_and_null_ids_sort_last(spark):
    text = generate_prose(1)
    rows = [(None, text), (4, text), (4, text), (4, "x")]
    docs = create_df(spark, "doc_id bigint, text string", rows)
    result = remove_repeated_spans(docs).select("doc_id", "text")
    assert_rows(result, [(None, ""), (4, text), (4, text), (4, "x")])


def test_removes_only_reported_spans(spark, corpus_dir):
    rows = queries.without_repeated_spans(spark, corpus_dir).collect()
    input_rows = read_rows(corpus_dir, "documents")
    assert len(rows) == len(input_rows)
    texts = {row["doc_id"]: row["text"] for row in input_rows}
    for row in filter(lambda row: row.removed_spans, rows):
        remaining = texts[row.doc_id]
        for start, end in reversed(row.removed_spans):
            remaining = remaining[:start] + remaining[end:]
        assert row.text.split() == remaining.split()


def test_splits_sentences_on_punctuation_and_line_breaks():
    parts = ["\n He said “stop!” ", "Pi is 3.14… ", "Title\n\n", "終わり。", "the rest"]
    assert split_sentences("".join(parts).encode()) == [part.encode() for part in parts]


def test_downstream_filter_does_not_reevaluate_udf(spark):
    filtered_df = remove_repeated_spans(create_texts_df(spark, ["a"])).where(
        "text != ''"
    )
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 2
