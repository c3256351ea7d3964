import re
from pathlib import Path
from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    to_sorted_tuples,
    generate_text,
)
from tests.support import write_files
from tillhouse import llm

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write 60 clean documents, plus cases (absolute ID >= 100) for each stage to filter out."""
    rng = Random(20)
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, generate_text(rng, 200, lang), lang)
        for n, lang in enumerate(["aa", "bb", "cc"] * 20)
    ]
    benchmark_text = generate_text(rng, 30)
    rows += [
        (100, "Совсем другой язык. " * 50, None),
        (101, None, "aa"),
        (-102, rows[0][1].upper(), "aa"),
        (103, apply_random_edits(rng, rows[3][1].split(), 2), "aa"),
        (
            104,
            f"{generate_text(rng, 80)} {benchmark_text[40:160]} {generate_text(rng, 80)}",
            "aa",
        ),
        rows[9],
        (None, generate_text(rng, 30_000), None),
    ]
    documents(spark, rows, LABELLED_SCHEMA).write.parquet(f"{path}/documents.parquet")
    benchmark_df = documents(spark, [(1, benchmark_text)], "item_id long, text string")
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_filters_only_expected_documents(spark, folder, monkeypatch):
    stage_inputs = []

    def spy_on(stage):
        return lambda spark, docs, path: stage_inputs.append(docs.collect()) or stage(
            spark, docs, path
        )

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = corpus_pipeline.run(spark, folder)

    ids = [{row.doc_id for row in rows} for rows in stage_inputs]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        {100, 101},
        {-102},
        {103},
        {104},
    ]
    assert all(set(rows) <= set(stage_inputs[0]) for rows in stage_inputs)
    packed_ids = pieces.filter("start = 0").select("doc_id").collect()
    assert to_sorted_tuples(packed_ids) == to_sorted_tuples(
        (doc_id,) for doc_id in [None, *range(60)]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, documents(spark, [], LABELLED_SCHEMA), folder).collect() == []


def test_readme_examples_run(spark, folder, tmp_path):
    # Synthetic chat record.
    write_files(tmp_path, {"chats/a.jsonl": '{"prompt": "Q", "completion": "A"}\n'})
    readme = Path(llm.__file__).with_name("README.md").read_text()
    for code in re.findall("```python\n(.*?)```", readme, re.S):
        code = code.replace('"/data/corpus', f'"{folder}').replace(
            '"/data', f'"{tmp_path}'
        )
        exec(code, {"spark": spark})
    assert all(
        any(tmp_path.glob(f"{name}/**/*.parquet")) for name in ("sequences", "shards")
    )
