"""Tests for reading, splitting and auditing LZO files. All corrupt files are synthetic."""

from __future__ import annotations

import re
from pathlib import Path
from random import Random

import pytest

from tableferry import storage
from tableferry.errors import DamagedInputError, NoInputError
from tableferry.plans.audit import audit_lzo_files, list_lzo_files
from tableferry.plans.split import split_large_files
from tableferry.sources import lzo
from tableferry.sources.codec import LZOP_CODEC
from tableferry.sources.lzo import LzoFolder, scan_lzo_text
from tests.support import (
    SPARK_JOB_ERRORS,
    assert_rows_equal,
    snapshot_files,
    to_local_path,
    encode_lzop,
    write_files,
)

NON_DATA_FILES = {
    "a.lzo.index": bytes(8),
    "notes.txt": b"no data\n",
    "_SUCCESS": b"",
    "_hidden.lzo": "no data",
    ".hidden.lzo": "no data",
    "upper.LZO": "no data",
}
NESTED_FILES = {
    "old/c.lzo": "no data",
    "k=v/d.lzo": "no data",
    "folder.lzo/e.lzo": "no data",
}


def lines_of(text: str) -> list[str]:
    lines = re.split(r"\r\n|\r|\n", text)
    return lines if lines[-1] else lines[:-1]


def generate_edge_case_text(seed: int, num_tokens: int) -> str:
    """Generate line endings, multibyte characters, BOMs and long lines at random byte offsets."""
    tokens = ["\n", "\r\n", "\r", "a", "bc", "é", "\U0001f600", "\ufeff", "x" * 900]
    return "first" + "".join(Random(seed).choices(tokens, [90] * 8 + [1], k=num_tokens))


@pytest.mark.parametrize(
    "others",
    [NON_DATA_FILES, NON_DATA_FILES | NESTED_FILES],
    ids=["files", "subfolders"],
)
def test_reads_only_visible_top_level_lzo_files(spark, tmp_path, others):
    data_files = {"a.lzo": "1\n2\n", "b [+%41].lzo": "2"}
    folder = LzoFolder(
        spark, write_files(tmp_path / "in [*] {box}", data_files | others)
    )
    assert_rows_equal(
        folder.lines(), [("a.lzo", "1"), ("a.lzo", "2"), ("b [+%41].lzo", "2")]
    )
    file_sizes = [len(encode_lzop(text)) for text in data_files.values()]
    assert folder.volume == (2, 0, sum(file_sizes), max(file_sizes))


def test_reads_lines_and_characters_across_block_boundaries(spark, tmp_path):
    text = " a \r\n\n\U0001f600\rlast"
    folder = write_files(
        tmp_path, {"a.lzo": encode_lzop(text, block_bytes=1), "no_text.lzo": ""}
    )
    lines = [row.line_text for row in scan_lzo_text(spark, folder).collect()]
    assert lines == [" a ", "", "\U0001f600", "last"]


@pytest.mark.parametrize(
    "flags", [0x03000001, 0x0300000D], ids=["from a file", "from a pipe"]
)
def test_accepts_lzop_cli_header_flags(spark, tmp_path, flags):
    folder = write_files(
        tmp_path, {"a.lzo": encode_lzop("1\n2", flags=flags, name=b"a")}
    )
    assert_rows_equal(scan_lzo_text(spark, folder), [("a.lzo", "1"), ("a.lzo", "2")])


@pytest.mark.parametrize(
    "files", [NON_DATA_FILES, NESTED_FILES, None], ids=["files", "subfolders", "absent"]
)
def test_folder_without_data_files_raises(spark, tmp_path, files):
    folder = write_files(tmp_path, files) if files else str(tmp_path / "absent")
    with pytest.raises(NoInputError):
        scan_lzo_text(spark, folder)


def test_zero_byte_file_raises(spark, tmp_path):
    with pytest.raises(DamagedInputError):
        scan_lzo_text(spark, write_files(tmp_path, {"a.lzo": "1", "b.lzo": b""}))


@pytest.mark.parametrize(
    "content",
    [
        encode_lzop("abc\n" * 99)[:200],
        encode_lzop("abc\n")[:-4],
        encode_lzop("abc\n")[:20],
        b"plain text\n" * 9,
    ],
    ids=["inside a block", "no end mark", "inside the header", "not compressed"],
)
def test_corrupt_file_raises_despite_ignore_corrupt_files(
    spark, tmp_path, setting, content
):
    setting("spark.sql.files.ignoreCorruptFiles", True)
    with pytest.raises(SPARK_JOB_ERRORS):
        scan_lzo_text(
            spark, write_files(tmp_path, {"a.lzo": "1", "b.lzo": content})
        ).collect()


def test_large_file_is_read_in_place_on_viewfs(spark, tmp_path, monkeypatch, caplog):
    write_files(
        tmp_path,
        {"a.lzo": encode_lzop(("x" * 63 + "\n") * 330_000, 2**18), "b.lzo": "small"},
    )
    monkeypatch.setattr(lzo, "OVERSIZED_BYTES", 2**24)
    scratch_before = set(to_local_path(storage.get_shared_folder(spark)).iterdir())
    lines_df = scan_lzo_text(spark, f"viewfs://mount/tmp/{tmp_path.name}")
    assert (lines_df.count(), len(lines_df.inputFiles())) == (330_001, 2)
    assert (
        set(to_local_path(storage.get_shared_folder(spark)).iterdir()) == scratch_before
    )
    assert "split_large_files" in caplog.text


def test_split_preserves_line_content_and_order(spark, tmp_path, setting):
    texts = {
        "plain.lzo": generate_edge_case_text(1, 6000),
        "7-adler %41+.lzo": generate_edge_case_text(2, 3000) + "\r",
        "crc.lzo": generate_edge_case_text(3, 3000) + "\n",
        "one_line.lzo": Random(4).randbytes(2500).hex(),
        "only_cr.lzo": "line\r" * 800,
        "only_crlf.lzo": "\r\n" * 2000,
        "small.lzo": "small",
    }
    flags = {"7-adler %41+.lzo": 0x3, "crc.lzo": 0x100}
    files = {
        n: encode_lzop(text, 7, flags.get(n, 0), n.encode())
        for n, text in texts.items()
    }
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    input_dir = write_files(tmp_path / "in box", files)
    output_dir = str(tmp_path / "pieces")
    files_before = snapshot_files(input_dir, "*")
    report = split_large_files(spark, input_dir, output_dir, 1500).collect()
    expected = (
        (name, len(lines_of(text)), name == "one_line.lzo")
        for name, text in texts.items()
    )
    assert_rows_equal(
        ((r.file_name, r.line_count, r.largest_piece_bytes > 1500) for r in report),
        expected,
    )
    assert (
        sum(row.piece_count for row in report)
        == len(snapshot_files(output_dir, "*.lzo"))
        > 30
    )

    actual_rows = sorted(
        scan_lzo_text(spark, output_dir).collect(), key=lambda row: row.file_name
    )
    assert [row.line_text for row in actual_rows] == [
        x for n in sorted(texts) for x in lines_of(texts[n])
    ]
    assert snapshot_files(input_dir, "*") == files_before


def test_split_distributes_rows_across_tasks(spark, tmp_path):
    source_df = spark.range(0, 600_000, 1, 1).selectExpr(
        "concat(id, ',', sha1(string(id))) AS text"
    )
    source_df.write.text(input_dir := str(tmp_path / "big"), compression=LZOP_CODEC)
    split_large_files(spark, input_dir, output_dir := str(tmp_path / "pieces"), 2**21)
    lines_df = scan_lzo_text(spark, output_dir)
    agg_exprs = "count(*)", "sum(hash(text))"
    actual_df = lines_df.selectExpr("line_text AS text")
    assert (
        actual_df.selectExpr(*agg_exprs).first()
        == source_df.selectExpr(*agg_exprs).first()
    )
    task_counts = (
        lines_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in task_counts) < 600_000 / 4


@pytest.mark.parametrize("damage", ["cut short", "bytes lost"])
def test_split_fails_on_corrupt_file_and_leaves_no_output(spark, tmp_path, damage):
    valid_lzop = encode_lzop("line\n" * 4000)
    content = (
        valid_lzop[:-4]
        if damage == "cut short"
        else valid_lzop[:9000] + valid_lzop[9010:]
    )
    input_dir = write_files(tmp_path / "in", {"a.lzo": content})
    output_dir = str(tmp_path / "pieces")
    with pytest.raises(SPARK_JOB_ERRORS):
        split_large_files(spark, input_dir, output_dir, 2000)
    assert not Path(output_dir).exists()


def test_audit_classifies_each_corruption_type(spark, tmp_path):
    valid_lzop = encode_lzop(generate_edge_case_text(5, 2000))
    valid_blocks = valid_lzop[38:-4]
    corrupt_block = bytes.fromhex("00000032 00000003 ffffff")
    files = {
        "1-sound.lzo": valid_lzop,
        "2-old/cut.lzo": valid_lzop[:-9],
        "garbled.lzo": valid_lzop[:-4] + corrupt_block + valid_blocks + bytes(4),
        "plain.lzo": b"text\n" * 1000,
        "small.lzo": "1",
    }
    folder = write_files(tmp_path, files)
    report = audit_lzo_files(list_lzo_files(spark, folder), folder).collect()
    statuses = [row.status for row in sorted(report)]
    assert statuses == ["sound", "damaged", "damaged", "not_lzo", "sound"]
