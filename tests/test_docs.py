"""Tests that documentation examples run against the current code."""

import re
import shlex
from pathlib import Path

import pytest
from tillhouse.plans.staging import restore_files

REPO_ROOT = Path(__file__).parent.parent


@pytest.fixture
def example(spark, data_dir, tmp_path):
    """Return a loader for a language's first README example, rewritten to use a small test stage."""
    restore_files(spark, data_dir, stage_url=str(tmp_path / "stage"))

    def load_example(language: str) -> str:
        code_block = re.search(
            f"```{language}\n(.*?)```", (REPO_ROOT / "README.md").read_text(), re.S
        )
        path_mapping = {"/data/tables": data_dir, "/data": str(tmp_path)}
        return re.sub(
            "|".join(path_mapping), lambda match: path_mapping[match[0]], code_block[1]
        )

    return load_example


def test_readme_python_example_runs(example):
    exec(example("python"), {})
