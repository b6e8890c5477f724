"""Reports replace each other in one step, and streaming tables survive stops and refuse other queries."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest
from curbside.sources.citations import read_report, report_folder, write_report
from curbside.streaming import runner
from curbside.streaming.runner import batch_schema, read_batches, run_batches

#: Writes a report of five rows in a process of its own.
OTHER_PROCESS = """
import sys
from pyspark.sql import SparkSession
from curbside.sources.citations import write_report
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
write_report(spark.range(5), sys.argv[1])
"""


def test_report_of_another_process_is_replaced_and_foreign_files_stay(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("kept")
    target = str(tmp_path)
    write_report(spark.range(3), target)
    assert read_report(spark, target).count() == 3
    subprocess.run([sys.executable, "-c", OTHER_PROCESS, target], check=True, cwd=Path(__file__).resolve().parents[1], timeout=120)
    assert read_report(spark, target).count() == 5
    write_report(spark.range(7), target)
    assert read_report(spark, target).count() == 7
    assert len(list(Path(report_folder(spark, target)).glob("*.csv"))) == 1
    assert (tmp_path / "keep.txt").read_text() == "kept"


def test_failed_report_leaves_the_last_one(spark, tmp_path):
    target = str(tmp_path / "report")
    write_report(spark.range(3), target)
    with pytest.raises(Exception):
        write_report(spark.range(3).selectExpr("raise_error('no') AS id"), target)
    assert read_report(spark, target).count() == 3


@pytest.fixture
def job(spark, tmp_path):
    """Adds rows to a source and runs a stream over it, one file per batch."""
    source, table = str(tmp_path / "source"), str(tmp_path / "table")

    def run(*files: range, checkpoint="checkpoint"):
        for numbers in files:
            spark.createDataFrame([(i,) for i in numbers], "id long").coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(source)
        run_batches(stream, table, str(tmp_path / checkpoint))
        return sorted(r.id for r in read_batches(spark, table, batch_schema(stream)).collect())

    return run


def forget_last_batch(checkpoint: Path) -> None:
    """Put a checkpoint back to where its last batch was planned but not finished."""
    last = max(int(p.name) for p in (checkpoint / "commits").iterdir() if p.name.isdigit())
    for name in (str(last), f".{last}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


def test_replayed_batch_counts_once(job, tmp_path):
    assert job(range(4), range(4, 10)) == list(range(10))
    forget_last_batch(tmp_path / "checkpoint")
    assert job(range(10, 12)) == list(range(12))


def test_stop_between_files_and_commit(job, tmp_path, monkeypatch):
    """The batch's files are there, but the job dies before it commits them."""
    assert job(range(4)) == list(range(4))

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception):
        patch.setattr(runner, "commit", stop)
        job(range(4, 10))
    assert len(list((tmp_path / "table").glob("part-*"))) == 2
    assert job() == list(range(10))


def test_second_checkpoint_on_a_table_is_an_error(job):
    assert job(range(4)) == list(range(4))
    with pytest.raises(Exception, match="belongs to streaming query"):
        job(range(4, 6), checkpoint="other")
    assert job() == list(range(6))
