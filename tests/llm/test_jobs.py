"""Test the built-in jobs and the corpus pipeline on sample data, edge-case rows and empty tables."""

import hashlib
import html
import random
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, generate_text, vocabulary
from tests.support import make_arrow_table, bag, get_sample_dir
from ticketlens.llm import jobs

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint, score string",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
JOBS = [
    jobs.personal_data_spans,
    jobs.suffix_tree_scores,
    jobs.embedding_groups,
    jobs.packed_pieces,
    jobs.page_articles,
    jobs.toxicity_scores,
    jobs.archived_captures,
    jobs.document_languages,
    jobs.duplicate_classes,
    jobs.benchmark_leaks,
]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), StructType.fromDDL(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_jobs(spark, data_dir: str, job_functions: list) -> dict:
    with ThreadPoolExecutor(5) as executor:
        return dict(
            zip(
                job_functions,
                executor.map(
                    lambda job: job(spark.newSession(), data_dir).toArrow(),
                    job_functions,
                ),
            )
        )


def sample(table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{get_sample_dir('sf0.01')}/{table}.parquet")


@pytest.fixture(scope="module")
def results(spark) -> dict:
    return run_jobs(spark, get_sample_dir("sf0.01"), JOBS)


def join_result_with_input(
    results: dict, job, table: str = "documents"
) -> pd.DataFrame:
    """Join a job's result to its input table, asserting that their rows match one-to-one."""
    joined_df = (
        results[job]
        .to_pandas()
        .merge(input_df := sample(table), on=input_df.columns[0], validate="one_to_one")
    )
    assert len(joined_df) == len(input_df) == len(results[job])
    return joined_df


def test_reports_pii_spans_with_digest_of_rule_matches(results):
    df = join_result_with_input(results, jobs.personal_data_spans)
    assert (df.n_email == df.text.str.count("@")).all() and df.n_email.any()
    assert (df.spans[~df.text.str.contains("[0-9@]")] == "").all()
    rule_only_df = df[
        df.spans.str.count(":") == 2 * (df.n_email + df.n_ip + df.n_card + df.n_phone)
    ]
    assert (
        rule_only_df.base_sha256
        == [hashlib.sha256(spans.encode()).hexdigest() for spans in rule_only_df.spans]
    ).all()


def test_suffix_tree_outperforms_baseline_on_held_out_documents(results):
    df = join_result_with_input(results, jobs.suffix_tree_scores)
    assert (
        df.held_out
        == [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in df.doc_id]
    ).all()
    assert (df.train_tokens == df.n_tokens[~df.held_out].sum()).all()
    assert (df.score > df.base_score)[df.held_out].mean() > 0.7


def test_embedding_groups_match_reference_sql(spark, tmp_path):
    embeddings = sample("embeddings").embedding
    perturbed_rows = [
        (1000 + n, (embeddings[n % 9] + embeddings[n + 9] * n / 200).tolist())
        for n in range(100)
    ]
    invalid_rows = [
        (2000, None),
        (2001, [0.0] * 64),
        (2002, [None] * 64),
        (2003, [float("nan")] * 64),
    ]
    data_dir = write_tables(
        tmp_path, embeddings=[*enumerate(embeddings), *perturbed_rows, *invalid_rows]
    )
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'")
        assert bag(jobs.embedding_groups(spark, data_dir)) == bag(
            pa.table(conn.sql(jobs.EMBEDDING_GROUPS_SQL))
        )


def test_piece_checksums_match_token_ids(results):
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path())
    docs = sample("documents")
    pieces = results[jobs.packed_pieces]
    tokens_by_doc = {
        row.doc_id: [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0]
        for row in docs.itertuples()
    }
    for piece in pieces.to_pandas().itertuples():
        piece_tokens = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(
            b"".join(token.to_bytes(4, "little") for token in piece_tokens)
        )
    assert len(pieces["sequence_id"].unique()) == -(
        -sum(map(len, tokens_by_doc.values())) // 1024
    )


def test_extracted_text_matches_article_element(results):
    for row in join_result_with_input(
        results, jobs.page_articles, "pages"
    ).itertuples():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>.*</article>", row.html)[0]
        )
        assert row.text == "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert row.n_chars == len(row.text)


def test_predicts_toxicity_and_language_of_held_out_documents(results):
    toxicity = (
        join_result_with_input(results, jobs.toxicity_scores)
        .merge(sample("labels"))
        .query("held_out")
    )
    assert (
        toxicity.predicted == toxicity.toxic
    ).mean() > 0.95 and toxicity.predicted.any()
    languages = join_result_with_input(results, jobs.document_languages).query(
        "held_out"
    )
    assert (languages.lang_pred == languages.lang).mean() > 0.98


def test_captures_record_payload_size_and_digest(results):
    for row in join_result_with_input(
        results, jobs.archived_captures, "pages"
    ).itertuples():
        payload = row.html.encode()
        assert (row.payload_bytes, row.payload_digest) == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )


def test_clusters_duplicates_and_flags_benchmark_leaks(results):
    clusters = join_result_with_input(results, jobs.duplicate_classes)
    assert (
        clusters.groupby("text").class_id.nunique() == 1
    ).all() and clusters.kept.sum() < clusters.text.nunique()
    leaks, items = (
        join_result_with_input(results, jobs.benchmark_leaks),
        sample("benchmark").text,
    )
    items, texts = (
        series.str.lower().str.replace(r"\W+", " ", regex=True).str.strip()
        for series in (items, leaks.text)
    )
    assert leaks.contaminated.tolist() == [
        any(item in text for item in items) for text in texts
    ]


def test_empty_input_produces_empty_output(spark, tmp_path):
    results = run_jobs(spark, write_tables(tmp_path), [*JOBS, corpus_pipeline.run])
    assert [job.__name__ for job, rows in results.items() if len(rows)] == []


def test_pipeline_packs_exactly_the_clean_documents(spark, tmp_path):
    # The insult and the email address are synthetic.
    rng, words = random.Random(0), vocabulary(3000)
    texts = [generate_text(rng, words, 150) for _ in range(120)]
    benchmark_item = generate_text(rng, words, 30)
    clean_rows = [
        *enumerate(texts[:100]),
        *{row for row in EDGE_CASE_ROWS if row[0] != -1},
    ]
    toxic_rows = [
        (doc_id, f"{texts[doc_id]} you gobdolk") for doc_id in range(100, 118)
    ]
    duplicates_and_leaks = [
        (200, texts[0]),
        (201, texts[1] + " more"),
        (202, f"{texts[118]} {benchmark_item}"),
        EDGE_CASE_ROWS[0],
        EDGE_CASE_ROWS[6],
    ]
    data_dir = write_tables(
        tmp_path,
        documents=[
            *clean_rows,
            *toxic_rows,
            *duplicates_and_leaks,
            (203, f"{texts[119]} a@example.org"),
        ],
        labels=[(doc_id, int(doc_id >= 100)) for doc_id in range(30, 115)],
        benchmark=[(1, benchmark_item), (2, None)],
    )
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path())
    expected = [
        (doc_id, *token)
        for doc_id, text in [*clean_rows, (203, f"{texts[119]} [EMAIL]")]
        for token in enumerate(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        )
    ]
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    actual = (
        (row.doc_id, *token)
        for row in pieces
        for token in enumerate(np.frombuffer(row.ids, "<u4"), row.start)
    )
    assert bag(actual) == bag(expected)
