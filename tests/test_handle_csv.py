"""Tests for importing handle lists from CSV, using synthetic data."""

import bz2
import csv
import gzip
import io
import random
from collections import Counter

from creatorloom.functions.text import WHITE_SPACE
from creatorloom.sources.handle_csv import count_handles, read_lines
from tests.support.work import work_done


def read_handle_counts(spark, path) -> dict[str, int]:
    return dict(count_handles(spark, str(path)).collect())


def test_first_fields_are_trimmed_and_blank_lines_skipped(spark, tmp_path):
    lines = [
        "@Ana,1,more",
        "",
        "\xa0bo ",
        ",2",
        '"a,b",3',
        '"say ""hi""\nthere",4',
        "#tag",
        "c\\d,5",
    ]
    (tmp_path / "unix.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "windows.csv").write_bytes(
        'bo,6\r\n\r\n"x\r\ny",7\r\n"",8\r\n'.encode()
    )
    seen_once = ["@Ana", "a,b", 'say "hi"\nthere', "#tag", "c\\d", "x\r\ny"]
    assert read_handle_counts(spark, tmp_path) == dict.fromkeys(seen_once, 1) | {
        "bo": 2,
        "": 2,
    }


def test_line_break_in_quoted_first_field_is_preserved(spark, tmp_path):
    (tmp_path / "list.csv").write_bytes(b'"a\r\nb",1\n\nc,2\n"d\re",3\nf,4\n')
    assert read_handle_counts(spark, tmp_path) == {
        "a\r\nb": 1,
        "c": 1,
        "d\re": 1,
        "f": 1,
    }


def test_missing_file_returns_no_handles_and_logs_error(spark, tmp_path, caplog):
    assert read_handle_counts(spark, tmp_path / "absent.csv") == {}
    assert "absent.csv" in caplog.text


def test_non_utf8_file_is_skipped_entirely(spark, tmp_path, caplog):
    (tmp_path / "good.csv").write_bytes("cé\n".encode())
    (tmp_path / "latin.csv").write_bytes("ana\ncé\n".encode("latin-1"))
    assert read_handle_counts(spark, tmp_path) == {"cé": 1}
    assert "latin.csv" in caplog.text


def test_truncated_files_are_skipped_entirely(spark, tmp_path, caplog):
    compressed = gzip.compress("".join(f"handle{i}\n" for i in range(200_000)).encode())
    (tmp_path / "good.csv.gz").write_bytes(gzip.compress(b"ana\n"))
    # Both files are deliberately truncated.
    for name in ("cut.csv.gz", "cut too.csv.gz"):
        (tmp_path / name).write_bytes(compressed[: len(compressed) // 2])
    assert read_handle_counts(spark, tmp_path) == {"ana": 1}
    assert "cut.csv.gz" in caplog.text and "too.csv.gz" in caplog.text


def test_large_file_is_read_in_parallel_regardless_of_quote_positions(spark, tmp_path):
    rng = random.Random(5)
    tokens = ["a", "é", " ", ",", ",", '"', '"', '""', "\n", "\n", "\r\n"]
    content = "".join(rng.choices(tokens, k=60_000)) + 'z"\n'
    (tmp_path / "large.csv").write_bytes(("\ufeff" + content).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert read_lines(session, str(tmp_path)).rdd.getNumPartitions() > 10
    records = csv.reader(io.StringIO(content, newline=""))
    expected = Counter(record[0].strip(WHITE_SPACE) for record in records if record)
    assert read_handle_counts(session, tmp_path) == expected


def test_job_count_does_not_grow_with_number_of_corrupt_files(spark, tmp_path, caplog):
    compressed = gzip.compress(b"lost\n" * 1000)
    job_counts = []
    (tmp_path / "joined.csv.gz").write_bytes(
        gzip.compress(b"ana\n") + gzip.compress(b"bo")
    )
    (tmp_path / "good.csv.bz2").write_bytes(bz2.compress(b"bo\n"))
    (tmp_path / "empty.csv").touch()
    for num_corrupt_files in (1, 50):
        # These files are deliberately truncated.
        for i in range(num_corrupt_files):
            (tmp_path / f"cut{i}.csv.gz").write_bytes(compressed[: -1 - i % 30])
        with work_done(spark) as metrics:
            assert read_handle_counts(spark, tmp_path) == {"ana": 1, "bo": 2}
        job_counts.append(metrics.jobs)
    assert job_counts[1] <= job_counts[0]
    assert "cut49.csv.gz" in caplog.text and "empty.csv" not in caplog.text


def test_file_with_unclosed_quote_is_skipped_entirely(spark, tmp_path, caplog):
    (tmp_path / "good.csv").write_text('"a\nb",1\n5" tall,2\n')
    (tmp_path / "open.csv").write_text('bo\n"cy\ndi\n')
    (tmp_path / "stray.csv").write_text('"' + "handle\n" * 200_000 + '"\n')
    assert read_handle_counts(spark, tmp_path) == {"a\nb": 1, '5" tall': 1}
    assert "open.csv" in caplog.text and "stray.csv" in caplog.text
