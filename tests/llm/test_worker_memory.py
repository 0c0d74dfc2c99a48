"""Test that Python worker memory usage stays low during and after a task. All texts are synthetic."""

import os
import random
import re
import sys
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc

from tests.llm.support import make_corpus_df, generate_text, vocabulary
from ticketlens.llm import toxicity
from ticketlens.llm.pii.labelling import generate_labelled_excerpts
from ticketlens.llm.support.texts import map_texts


def test_worker_releases_freed_memory_after_task(spark):
    def get_anon_rss_mb(pid: int) -> int:
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[
                    1
                ]
            )
            >> 10
        )

    def fragment_heap(texts):
        blocks = [os.urandom(50_000) for _ in range(4000)]
        # Keep a few blocks alive after the task, as a cache would, so the heap cannot shrink automatically.
        sys.surviving_blocks = blocks[::-100]
        return pa.array([[os.getpid(), get_anon_rss_mb(os.getpid())]])

    df = spark.range(1, numPartitions=1).selectExpr("string(id) AS text")
    [((worker_pid, task_rss_mb),)] = df.select(
        map_texts("text", fragment_heap, "array<long>")
    ).collect()
    assert get_anon_rss_mb(worker_pid) < task_rss_mb - 150


def test_ngram_counting_has_low_memory_overhead():
    text = generate_text(random.Random(0), vocabulary(2000), 1000).encode()

    def count_ngrams(copies: int) -> pa.Table:
        batch = pa.record_batch(
            {"text": [text] * 3 * copies, "toxic": [True, False, False] * copies}
        )
        return pa.Table.from_batches(
            toxicity._count_document_frequencies(iter([batch]))
        )

    tracemalloc.start()
    try:
        counts, (_, peak_bytes) = count_ngrams(150), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert counts["bucket"] == count_ngrams(1)["bucket"]
    assert [pc.unique(counts[name]).to_pylist() for name in ("clean", "toxic")] == [
        [300],
        [150],
    ]
    assert peak_bytes < 64 << 20


def test_reading_labelled_excerpts_requires_no_python_worker(spark):
    excerpts_df = generate_labelled_excerpts(
        make_corpus_df(spark, [(1, "one short text"), (2, "and another")]), examples=20
    )
    assert "Python" not in excerpts_df._jdf.queryExecution().executedPlan().toString()
    assert excerpts_df.count() == 20
