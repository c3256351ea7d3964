from hashlib import sha256

import pytest

from tests.llm.corpus import documents, to_sorted_tuples
from tests.support import get_explain_output
from tillhouse.llm.digest_index import DigestIndex


@pytest.fixture
def index(spark, tmp_path) -> DigestIndex:
    return DigestIndex(spark, str(tmp_path / "an index"), buckets=4)


def admit_and_collect(index: DigestIndex, rows) -> list[tuple]:
    return to_sorted_tuples(
        index.admit(documents(index.spark, rows)).drop("digest").collect()
    )


def test_keeps_largest_id_among_duplicates(index):
    long_text = "Word " * 500_000
    texts = {
        1: "Tea É",
        2: "tEA É",
        3: "tea é",
        4: None,
        5: "",
        6: " ",
        7: long_text,
        8: long_text.lower(),
    }
    rows = [
        *texts.items(),
        (9, long_text + "!"),
        (None, "TEA É"),
        (None, "alone"),
        (3, "tea é"),
    ]
    assert admit_and_collect(index, rows) == to_sorted_tuples(
        [
            *[(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False)],
            *[(3, 3, 2, True), (3, 3, 2, True)],
            *[(4, 5, 2, False), (5, 5, 2, True), (6, 6, 1, True)],
            *[
                (7, 8, 2, False),
                (8, 8, 2, True),
                (9, 9, 1, True),
                (None, None, 1, True),
            ],
        ]
    )
    assert (
        index.entries().filter("keep_id = 2").first().digest
        == sha256("tea É".encode()).digest()
    )


def test_reopened_index_appends_only_new_texts_idempotently(spark, index, tmp_path):
    admit_and_collect(index, [(1, "old")])
    assert not spark.catalog.listTables("default", "digest_index_*")

    reopened = DigestIndex(spark.newSession(), str(tmp_path / "an index"))
    batch = [(2, "OLD"), (3, "new"), (4, "New")]
    expected = [(2, 1, 1, False), (3, 4, 2, False), (4, 4, 2, True)]
    assert reopened.buckets == 4
    assert (
        admit_and_collect(reopened, batch)
        == admit_and_collect(reopened, batch)
        == expected
    )
    assert sorted(row.keep_id for row in reopened.entries().collect()) == [1, 4]


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, index):
    admit_and_collect(index, [(doc_id, f"text {doc_id}") for doc_id in range(50)])
    plan = get_explain_output(
        index.unseen(spark.range(9).selectExpr("binary(string(id)) AS digest"))
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert "Exchange" not in plan.split("Range")[1]


def test_removes_duplicates_and_preserves_columns(spark, index):
    docs = documents(
        spark, [(1, "a"), (2, "A"), (2, "A"), (2, "b"), (None, None), (None, "a")]
    )
    deduped_docs = index.without_copies(docs)
    assert deduped_docs.columns == docs.columns
    assert to_sorted_tuples(deduped_docs.select("doc_id", "text").collect()) == [
        (2, "A"),
        (2, "b"),
        (None, None),
    ]


def test_empty_batch_is_noop(index):
    assert admit_and_collect(index, []) == []
    assert index.entries().isEmpty()
