"""Streaming jobs: files arrive in waves, the queries stop and resume."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from ratewise.sources import reviews as R
from ratewise.streaming import reviews_stream as S
from tests.conftest import assert_same_rows


def _arrivals(src: str, parts: int) -> list:
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def _deliver(chunks, folder, start, stop, name):
    os.makedirs(folder, exist_ok=True)
    for i in range(start, stop):
        pq.write_table(chunks[i], os.path.join(folder, f"{name}-{i:03d}.parquet"))


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="ratewise-stream-")


def test_ingest_stream_matches_batch(spark, sf_odd, work):
    chunks = _arrivals(os.path.join(sf_odd, "review_lines.parquet"), 4)
    inbox = os.path.join(work, "lines")

    def run():
        src = S.read_stream(spark, inbox, S.REVIEW_LINE_SCHEMA, files_per_batch=1)
        for q in S.stream_ingest_reviews(src, f"{work}/out", f"{work}/ck"):
            q.awaitTermination()

    _deliver(chunks, inbox, 0, 2, "lines")
    run()
    _deliver(chunks, inbox, 2, 4, "lines")
    run()
    run()
    lines = spark.read.parquet(os.path.join(sf_odd, "review_lines.parquet"))
    typed, bad = R.ingest_review_lines(lines)
    cols = ["line_id", *R.SPLIT_COLUMNS]
    assert_same_rows(spark.read.parquet(f"{work}/out/reviews"), typed, cols, rel=1e-7)
    assert_same_rows(spark.read.parquet(f"{work}/out/quarantine"), bad,
                     ["line_id", "source_file", "line"])
