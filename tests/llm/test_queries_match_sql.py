"""Check that each built-in text query expressible in SQL returns exactly the same rows as its SQL equivalent."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from metricroll.llm import queries, queries_sql
from tests.helpers import assert_matches_sql
from tests.llm.corpus import edge_case_rows

# Synthetic test URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "https://example.org",
    "HTTP://WWW.Example.ORG/es/a?to=http://b.com/de/",
    "https://myexample.org/es/",
    "https://example.org/en/12#top",
    "https://example.org:8080/es/",
    "ftp://com/de/",
    "https://a.com/DE/",
    ":///fr/",
]


@pytest.fixture(scope="module")
def odd_texts_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd-texts")
    texts = [text for _, text in edge_case_rows()]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"page_id": range(len(EDGE_CASE_URLS)), "url": EDGE_CASE_URLS}),
        data_dir / "pages.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    ["exact_copy_groups", "near_copy_groups", "url_verdicts", "repeated_passages"],
)
@pytest.mark.parametrize("tables", ["small_dir", "odd_texts_dir"])
def test_query_matches_reference_sql(request, spark, tables, name):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir),
        getattr(queries_sql, name.upper()),
        data_dir,
    )
