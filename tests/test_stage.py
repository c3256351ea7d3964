import gzip
import random
from datetime import datetime

import pytest

from tests.support import assert_same_rows, values, write_files
from tillhouse.schemas import STAGE_LINES, fields_to_ddl
from tillhouse.sources.archive import StageUpload, write_whole_files
from tillhouse.sources.files import FileStore
from tillhouse.sources.records import LINE, CsvFormat
from tillhouse.sources.stage import Stage
from tillhouse.sources.tables import create_literal_df

EARLY = datetime(2026, 1, 2, 3, 4, 5)
LATE = datetime(2026, 3, 8, 2, 30)


def make_stage_lines_df(spark, rows):
    return create_literal_df(spark, rows, fields_to_ddl(STAGE_LINES))


def test_restored_file_is_byte_identical(spark, tmp_path):
    lines = [f'é{line_no},"x" \r' * (line_no % 3) for line_no in range(1, 301)]
    rows = [
        ("a b/big.csv", line_no, EARLY, line) for line_no, line in enumerate(lines, 1)
    ]
    random.Random(1).shuffle(rows)
    stage = write_whole_files(
        make_stage_lines_df(spark, rows), Stage(spark, str(tmp_path))
    )

    content = "".join(f"{line}\n" for line in lines).encode()
    assert [path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()] == [
        content
    ]
    assert_same_rows(stage.list_files(), [("a b/big.csv", len(content), EARLY, False)])


def test_large_file_is_uploaded_in_parallel_on_non_default_file_system(spark):
    large_file_path = "a {b}/_c,1,2 é%41.csv.gz"
    rows = [(large_file_path, line_no, EARLY, "é") for line_no in range(1000)]
    rows += [
        (f"a {{b}}c/{line_no % 20}.csv", line_no, LATE, "x") for line_no in range(2000)
    ]
    stage = (
        StageUpload(make_stage_lines_df(spark, rows), "viewfs://cluster/data/pieces")
        .deliver()
        .under("a {b}")
    )
    assert_same_rows(stage.list_files(), [(large_file_path, 3000, EARLY, False)])
    assert len(stage.read_lines().inputFiles()) >= 3
    assert values(stage.read_lines(), LINE) == ["é"] * 1000


def test_files_are_not_visible_in_stage_until_delivered(spark, tmp_path):
    rows = [("a.csv", 1, EARLY, "a"), ("b.csv", 1, EARLY, "b"), ("b.csv", 2, LATE, "b")]
    upload = StageUpload(make_stage_lines_df(spark, rows), str(tmp_path))
    assert upload.stage.list_files().isEmpty()
    assert values(upload.deliver(before=LATE).list_files(), "file_path") == ["a.csv"]
    for _ in range(2):
        assert values(upload.deliver().list_files(), "file_path") == ["a.csv", "b.csv"]


def test_restore_rejects_path_traversal_and_overwrites(spark, tmp_path):
    write_files(tmp_path, {"stage/mine.csv": "mine"})
    stage = Stage(spark, str(tmp_path / "stage"))
    with pytest.raises(ValueError):
        write_whole_files(
            make_stage_lines_df(spark, [("../out.csv", 1, EARLY, "x")]), stage
        )
    with pytest.raises(FileExistsError):
        write_whole_files(
            make_stage_lines_df(spark, [("mine.csv", 1, EARLY, "x")]), stage
        )
    assert (tmp_path / "stage/mine.csv").read_text() == "mine"
    assert not (tmp_path / "out.csv").exists()


def test_subpath_matches_directory_not_name_prefix(spark, tmp_path):
    write_files(tmp_path, {"truck/x/a.csv": "1\n", "truck_notes/b.csv": "2\n"})
    stage = Stage(spark, str(tmp_path))
    assert values(stage.under("truck/").list_files(), "file_path") == ["truck/x/a.csv"]
    assert stage.under("missing").list_files().isEmpty()


def test_reads_gzip_files_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"1\r\n2\r\n"))
    stage = Stage(spark, str(tmp_path), CsvFormat(line_end="\r\n"))
    assert values(stage.read_lines(), LINE) == ["1", "2"]


def test_only_folders_allocated_in_current_run_can_be_discarded(spark, tmp_path):
    write_files(tmp_path, {"theirs/a": "a"})
    file_store = FileStore(spark, str(tmp_path))
    owned_folder = file_store.new_folder_name("own-")
    file_store.make_folder(owned_folder)
    for folder in ("theirs", "", f"{owned_folder}/.."):
        with pytest.raises(PermissionError):
            file_store.discard(folder)
    file_store.discard(owned_folder)
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]
