"""The command-line runners list, run and write jobs."""

from __future__ import annotations

import os

from martflow.__main__ import available_jobs, main
from martflow.operators import words
from martflow.sources.tables import read_table
from martflow.streaming import tables
from martflow.streaming.__main__ import main as stream_main


def test_runner_lists_every_job_with_a_description(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(available_jobs()) >= 70
    assert all(len(line.split(None, 1)) == 2 for line in out)


def test_runner_writes_a_result_table(spark, tiny_dir, scratch_dir):
    out = os.path.join(scratch_dir, "top")
    assert main(["topk_words", tiny_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_stream_runner_counts_words_once(spark, tiny_dir, scratch_dir):
    root = os.path.join(scratch_dir, "words")
    source = os.path.join(tiny_dir, "text_lines.parquet")
    assert stream_main(["words", source, root, "--once"]) == 0
    assert stream_main(["words", source, root, "--once"]) == 0
    got = tables.latest_values(spark, f"{root}/changes", ["word"], snapshots=f"{root}/snapshots")
    expected = words.word_count(read_table(spark, tiny_dir, "text_lines"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
