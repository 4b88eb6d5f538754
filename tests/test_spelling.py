import itertools
import random

from starmart.operators import spelling
from tests.compare import assert_rows, create_df

SCHEMA = "column_name string, value string, row_count bigint"
ALPHABET = "ab😀"


def _single_edit_variants(word):
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edits = {
        prefix + char + rest
        for prefix, suffix in splits
        for char in ["", *ALPHABET]
        for rest in (suffix, suffix[1:])
    }
    return edits - {word}


def test_typo_detection_matches_brute_force_on_similar_words(spark):
    rng = random.Random(6)
    words = [
        "".join(w) for n in range(5) for w in itertools.product(ALPHABET, repeat=n)
    ]
    counts = {word: rng.choice([1, 1, 2, 10, 19, 20, 100]) for word in words}
    expected = []
    for word, count in counts.items():
        candidates = [
            w for w in _single_edit_variants(word) if counts.get(w, 0) >= 10 * count
        ]
        if candidates:
            best_match = min(
                candidates, key=lambda candidate: (-counts[candidate], candidate)
            )
            expected.append(("c", word, count, best_match, counts[best_match]))

    input_df = create_df(
        spark, SCHEMA, [("c", *item) for item in counts.items()] + [("other", "a", 999)]
    )
    assert_rows(spelling.find_likely_typos(input_df), expected)


def test_variants_normalize_case_spaces_and_unicode_but_keep_accents(spark):
    variants = [
        ("c", "Café Zoe", 2),
        ("c", " cafe\u0301  zoe", 2),
        ("c", "CAFÉ ZOE ", 1),
    ]
    non_variants = [
        ("c", "Cafe Zoe", 9),
        ("c", "Café\tZoe", 9),
        ("other", "café zoe", 9),
    ]
    result_df = spelling.find_spelling_variants(
        create_df(spark, SCHEMA, variants + non_variants)
    )
    assert_rows(result_df, [(*row, " cafe\u0301  zoe") for row in variants])
