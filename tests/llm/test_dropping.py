import pytest

from tests.llm.corpora import explain_plan, with_conflicting_columns
from tests.support import values
from velolake.llm import dropping
from velolake.llm.corpus import ROW_KEY


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """Two Parquet files, each spanning more than one bitmap. A third of the rows are duplicates of a single row."""
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    ids_df = spark.range(0, 70_000, 1, 2).selectExpr("if(id % 3 = 0, -1, id) AS doc_id")
    docs_df = ids_df.selectExpr(
        "*", "string(doc_id) AS text", "0 AS file", "0 AS number", "0 AS _metadata"
    )
    with_conflicting_columns(docs_df).write.parquet(path)
    return spark.read.parquet(path).filter("doc_id <> 1")


@pytest.mark.parametrize(
    "max_bitmaps, repeats_too", [(4096, False), (4096, True), (2, True)]
)
def test_drops_rows_without_shuffle(
    docs, no_broadcasts, monkeypatch, max_bitmaps, repeats_too
):
    monkeypatch.setattr(dropping, "MAX_BROADCAST_BITMAPS", max_bitmaps)
    filtered_df = dropping.drop_rows_by_key(
        docs,
        docs.filter("doc_id % 7 = 0").selectExpr(f"{ROW_KEY} AS row_key"),
        repeats_too,
    )
    assert (
        filtered_df.columns == docs.columns
        and "hashpartitioning" not in explain_plan(filtered_df)
    )
    expected_unique_ids = [n for n in range(2, 70_000) if n % 3 and n % 7]
    assert (
        values(filtered_df, "doc_id")
        == [-1] * (1 if repeats_too else 23_334) + expected_unique_ids
    )
