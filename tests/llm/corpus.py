"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.compare import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, toxic int",
    "pages": "page_id bigint, url string, html string",
}

_SYLLABLES = "ba ko ri su ne ta mi lo pu ge".split()
_FUNCTION_WORDS = "the of and to in that".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One TWO",
    "no\xa0break here\x1c or\x85there",
    "ÉCOLE école İ ß 😀😀 日本語のテキスト。次の文。",
    "a\x00b 'quoted' isn't\r\n\r\nline\nline\n \nline ",
    "# * $ % & | < > " * 5,
    "x" * 5000,
]


def generate_prose(seed, sentences=12, words=9):
    """Generate sentences of pseudo-words and English function words, determined by `seed`."""
    rng = random.Random(seed)

    def generate_word(position):
        if position % 3 == 1:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=3))

    return " ".join(
        " ".join(map(generate_word, range(words))).capitalize() + "."
        for _ in range(sentences)
    )


def create_texts_df(spark, texts):
    """Create a (doc_id, text) DataFrame with ids starting at 0."""
    return create_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


def make_document(doc_id, text, source="web"):
    """Build a row for the `documents` table."""
    return doc_id, text, "en", source, None if text is None else len(text)


def make_edge_case_documents():
    """Build clean rows, unusual or long texts, and null, duplicate or extreme ids and sources."""
    rows = [
        make_document(index, generate_prose(index), "abc"[index % 3])
        for index in range(12)
    ]
    rows += [
        make_document(100 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        rows[0],
        make_document(1, generate_prose("other")),
        make_document(50, generate_prose(2), None),
    ]
    rows += [
        make_document(None, generate_prose("nameless")),
        (None,) * 5,
        make_document(-(2**63), generate_prose("low"), ""),
    ]
    return rows + [
        make_document(2**63 - 1, generate_prose("long", sentences=8000), "É")
    ]


def write_tables(folder, **tables):
    """Write the given tables to `folder` as Parquet; omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), Path(folder, f"{name}.parquet")
        )
    return str(folder)


def read_rows(folder, name):
    """Read a Parquet table as a list of row dictionaries."""
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()
