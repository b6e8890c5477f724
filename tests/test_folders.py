"""Watched folders: CSV record files and text files read as streams give the same rows as batch parsing."""

from __future__ import annotations

import pathlib

from curbside.operators import records as rec_ops
from curbside.operators import text as text_ops
from curbside.sources.files import read_csv_stream, read_text_stream
from curbside.sources.tables import read_table
from curbside.streaming.relay import run_relay
from curbside.streaming.runner import read_folder, run_to_folder


def write_files(rows, folder: pathlib.Path, suffix: str) -> None:
    """Write (file_name, line_number, line) rows back into files, lines in order."""
    files: dict[str, list[tuple[int, str]]] = {}
    for name, number, line in rows:
        files.setdefault(name, []).append((number, line))
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        body = "\n".join(line for _, line in sorted(lines)) + "\n"
        (folder / f"{pathlib.Path(name).stem}{suffix}").write_text(body, encoding="utf-8")


def test_csv_folder_matches_line_parsing(spark, data_root, tmp_path):
    lines = read_table(spark, f"{data_root}/sf0.01", "record_lines")
    raw = [(r.file_name, r.line_number, r.line) for r in lines.collect()]
    write_files(raw, tmp_path / "in", ".csv")
    stream = read_csv_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
    run_to_folder(stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    got = sorted(map(tuple, read_folder(spark, str(tmp_path / "out"), stream.schema).collect()), key=repr)
    non_blank = lines.filter("trim(line) != ''")
    want = sorted(map(tuple, rec_ops.parse_record_lines(non_blank, keep=()).collect()), key=repr)
    assert got == want


def test_text_folder_tail_has_every_line(spark, data_root, tmp_path):
    lines = read_table(spark, f"{data_root}/sf0.01", "text_lines")
    raw = [(r.file_name, r.line_number, r.line) for r in lines.collect()]
    write_files(raw, tmp_path / "in", ".txt")
    stream = read_text_stream(spark, str(tmp_path / "in"))
    run_to_folder(stream.select("file_name", "value"), str(tmp_path / "out"), str(tmp_path / "ck"))
    got = sorted(r.value for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == sorted(line for _, _, line in raw)
    counts = {r.token: r.occurrences for r in text_ops.word_counts(spark.read.parquet(str(tmp_path / "out")), line="value").collect()}
    assert counts == {r.token: r.occurrences for r in text_ops.word_counts(lines).collect()}


def test_relay_round_trip(spark, data_root, tmp_path):
    lines = read_table(spark, f"{data_root}/sf0.001", "record_lines")
    src = tmp_path / "lines"
    lines.write.parquet(str(src))
    stream = spark.readStream.schema(lines.schema).parquet(str(src))
    run_relay(stream, str(tmp_path / "topic"), str(tmp_path / "rows"), str(tmp_path / "ck"))
    got = sorted(map(tuple, spark.read.parquet(str(tmp_path / "rows")).drop("timestamp").collect()), key=repr)
    want = sorted(map(tuple, rec_ops.parse_record_lines(lines, keep=()).collect()), key=repr)
    assert got == want


def test_library_and_tests_stand_alone():
    import re

    pattern = re.compile(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", re.MULTILINE)
    root = pathlib.Path(__file__).resolve().parents[1]
    for folder in ("curbside", "tests"):
        for path in (root / folder).rglob("*.py"):
            assert not pattern.search(path.read_text()), path


def test_relay_resumes_without_loss_or_repeats(spark, data_root, tmp_path):
    lines = read_table(spark, f"{data_root}/sf0.001", "record_lines")
    first = lines.filter("line_number <= 5")
    second = lines.filter("line_number > 5")
    src = str(tmp_path / "lines")
    first.coalesce(1).write.parquet(src)
    for step in range(2):
        stream = spark.readStream.schema(lines.schema).parquet(src)
        run_relay(stream, str(tmp_path / "topic"), str(tmp_path / "rows"), str(tmp_path / "ck"))
        if step == 0:
            second.coalesce(1).write.mode("append").parquet(src)
    got = sorted(map(tuple, spark.read.parquet(str(tmp_path / "rows")).drop("timestamp").collect()), key=repr)
    want = sorted(map(tuple, rec_ops.parse_record_lines(lines, keep=()).collect()), key=repr)
    assert got == want
    assert spark.read.parquet(str(tmp_path / "topic")).count() == len(want)
