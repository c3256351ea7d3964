import re
from collections import defaultdict
from itertools import accumulate
from random import Random
from zlib import crc32

import pytest

from tests.llm.corpus import documents, to_sorted_tuples, generate_text
from tests.support import get_explain_output
from tillhouse.llm.sharding import assign_shards, write_shards

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def group_by_shard(assignments_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(assignments_df.collect(), key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_shard_sizes_are_balanced_despite_source_and_text_skew(spark):
    rng = Random(19)
    texts = [generate_text(rng, rng.randint(5, 80)) for _ in range(900)]
    texts += texts[:30] + [generate_text(rng, 40)] * 450
    sources = ["hot"] * 5 + ["a", "b", "c", None]
    rows = [
        (n, text, rng.choice("xyz"), rng.choice(sources))
        for n, text in enumerate(texts)
    ]
    assignments_df = assign_shards(documents(spark, rows, DOCUMENT_SCHEMA), shards=7)
    shards = group_by_shard(assignments_df)

    assert not re.search("Python|Pandas|Arrow", get_explain_output(assignments_df))
    assert list(shards) == list(range(7))
    shard_by_doc = {row.doc_id: row.shard for shard in shards.values() for row in shard}
    assert sorted(shard_by_doc) == list(range(len(texts)))
    assert all(
        shard_by_doc[doc_id] == shard_by_doc[900 + doc_id] for doc_id in range(30)
    )
    boundaries = list(
        accumulate(sum(row.size for row in shard) for shard in shards.values())
    )
    max_row_bytes = max(len(text.encode()) + 16 for text in texts)
    assert all(
        abs(offset - boundaries[-1] * n / 7) <= max_row_bytes
        for n, offset in enumerate(boundaries, 1)
    )


def test_grid_is_sharded_into_quadrants_of_target_size(spark):
    rows = [(n, f"{n:04}", n % 8, n // 8 * 1000.0) for n in range(64)]
    docs = documents(spark, rows, "doc_id long, text string, x int, y double")
    shards = group_by_shard(
        assign_shards(docs, target_bytes=16 * 20, dimensions=["x", "y"])
    )
    quadrants = [
        {(row.doc_id % 8 // 4, row.doc_id // 32) for row in shard}
        for shard in shards.values()
    ]
    assert quadrants == [{(0, 0)}, {(0, 1)}, {(1, 0)}, {(1, 1)}]


def test_sharding_handles_nulls_duplicates_and_extreme_values(spark):
    long_text = "é" * 1_000_000
    rows = [
        (None, None, None),
        (1, "", float("nan")),
        (2, long_text, float("inf")),
        *[(3, "a", -1e308)] * 2,
    ]
    docs = documents(
        spark, [*rows, (4, "b", 1e308)], "doc_id long, text string, x double"
    )
    shards = group_by_shard(assign_shards(docs, shards=5, dimensions=["x", "shard"]))
    assert set(shards) <= set(range(5))
    assert to_sorted_tuples(row[:3] for shard in shards.values() for row in shard) == [
        (1, 16, 0),
        (2, 2_000_016, crc32(long_text.encode())),
        *[(3, 17, crc32(b"a"))] * 2,
        (4, 17, crc32(b"b")),
        (None, 16, 0),
    ]


def test_sharding_handles_empty_input_and_rejects_invalid_arguments(spark):
    docs = documents(spark, [], DOCUMENT_SCHEMA)
    assert assign_shards(docs, shards=3).collect() == []
    for options in ({}, {"shards": 0}, {"shards": 2, "target_bytes": 9}):
        with pytest.raises(ValueError):
            assign_shards(docs, **options)


def test_write_shards_round_trips_documents(spark, tmp_path):
    docs = documents(
        spark, [(n, f"text {n}", "x", None) for n in range(40)], DOCUMENT_SCHEMA
    )
    write_shards(docs, str(tmp_path / "out"), shards=2)
    assert len(list(tmp_path.glob("out/shard=*/*.parquet"))) == 2
    written_df = spark.read.parquet(str(tmp_path / "out")).select("row.*")
    assert sorted(written_df.collect()) == sorted(docs.collect())
