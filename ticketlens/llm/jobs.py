"""Predefined jobs over a data directory. Each is a function ``(spark, data_dir)`` that returns a DataFrame.

The directory holds ``documents (doc_id, text, lang, ...)``, ``labels (doc_id, toxic)``, ``benchmark (item_id, text)``,
``pages (page_id, url, html)`` and ``embeddings (vec_id, embedding)`` as ``<name>.parquet``. Jobs that train a model
select a holdout set by a checksum of the document ids and flag its rows, so the output can be used for evaluation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
)

from ticketlens.llm.decontamination.index import build_index, split_items
from ticketlens.llm.decontamination.screening import with_matches
from ticketlens.llm.grid_join import near_duplicate_vectors
from ticketlens.llm.html.extraction import extract_articles
from ticketlens.llm.language import identify_language, train_language_model
from ticketlens.llm.minhash.classes import cluster_near_duplicates
from ticketlens.llm.packing import pack_sequences, explode_pieces
from ticketlens.llm.pii.detection import detect_pii
from ticketlens.llm.pii.labelling import generate_labelled_excerpts
from ticketlens.llm.pii.rules import KINDS
from ticketlens.llm.pii.training import train_tagger
from ticketlens.llm.suffix_tree import score_texts, train_tree
from ticketlens.llm.toxicity import toxicity_score, train_toxicity_model
from ticketlens.llm.warc.archives import write_archives
from ticketlens.llm.warc.index import build_capture_index
from ticketlens.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def held_out(num_folds: int, fold: int) -> Column:
    """Flag rows where the CRC-32 of the ``doc_id`` string mod ``num_folds`` is ``fold``. Null ids are never flagged."""
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII: counts and a digest of the rule matches, plus all rule and tagger spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_rule_matches(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents")
    detections = docs.select(
        "doc_id",
        detect_pii(train_tagger(generate_labelled_excerpts(docs))).alias("found"),
    )
    rule_spans = F.filter("found", lambda span: span.by_rule)
    return detections.select(
        "doc_id",
        *map(count_rule_matches, KINDS),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree and under its root alone (6/7 training split)."""
    docs = read_table(spark, data_dir, "documents")
    tree = train_tree(docs.filter(~held_out(7, 2)))
    train_tokens = lit(tree.train_tokens).cast("long").alias("train_tokens")
    scores = score_texts(docs, tree)
    return scores.select(
        "doc_id",
        held_out(7, 2),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.95 END
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached r GROUP BY vec_id
"""


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count (cosine similarity >= 0.95), connected component and ``kept`` flag."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = explode_pieces(
        pack_sequences(
            read_table(spark, data_dir, "documents"), get_tokenizer_path(tokenizer_dir)
        )
    )
    ids_crc32 = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", ids_crc32, "doc_tokens", "sequence_id", "offset"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    articles = extract_articles(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def archived_captures(
    spark: SparkSession, data_dir: str, fetched_at: str = "2026-01-01T00:00:00Z"
) -> DataFrame:
    """Write the pages as one crawl to WARC files in the shared scratch directory and return their capture index."""
    path = new_scratch_path(spark, "warc")
    write_archives(
        read_table(spark, data_dir, "pages").withColumn("fetched_at", lit(fetched_at)),
        path,
    )
    return build_capture_index(spark, path).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_no",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out(5, 0))
    )
    scores = docs.select("doc_id", held_out(5, 0), toxicity_score(model).alias("score"))
    return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and ``lang:start:end`` spans, training on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    prediction = identify_language(train_language_model(docs.filter(~held_out(5, 0))))
    spans = transform(
        "verdict.spans", lambda span: concat_ws(":", span.lang, span.start, span.end)
    )
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id",
        held_out(5, 0),
        col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        array_join(spans, ",").alias("spans"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether deduplication keeps it."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "digest"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items, and best match with its scores."""
    index = build_index(split_items(read_table(spark, data_dir, "benchmark")))
    screened = with_matches(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), index
    )
    best_match = get(
        F.filter("matches", lambda match: match.bm25 == array_max("matches.bm25")), 0
    )
    return screened.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        *(
            best_match[name].alias(name)
            for name in ("item_id", "bm25", "question_overlap", "answer_overlap")
        ),
    )
