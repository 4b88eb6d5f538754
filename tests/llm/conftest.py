import pytest

from starmart.llm import bpe
from starmart.llm.queries import VOCABULARY_FILE
from tests.llm.corpus import make_edge_case_documents, write_tables

# Synthetic URLs for the tests.
_EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://example.org?x=/es/",
    "HTTPS://WWW.Example.ORG/es/a#b",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org:8080/es/",
    "http://example.org./es/",
    "http://.org/",
    "http://Édith.example.org/en/12\n3",
    "http://a.net/go?to=http://a.com/de/",
    "http://com/de/",
    "http://" + "a." * 3000 + "com/fr/" + "b" * 9000,
]


@pytest.fixture(scope="session")
def vocabulary():
    return bpe.read_vocabulary(VOCABULARY_FILE)


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    pages = [
        (page_id or None, url, "<p>x") for page_id, url in enumerate(_EDGE_CASE_URLS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=make_edge_case_documents(),
        labels=[
            (0, 1),
            (0, 0),
            (1, 1),
            (None, 1),
            (3, None),
            (100, 1),
            (999, 1),
            (4, 0),
        ],
        pages=[*pages, pages[6], (None, None, None)],
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)
