"""Test the full-table queries on a sample corpus and the end-to-end pipeline on a synthetic corpus."""

import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from spendsieve.llm import queries
from spendsieve.llm.bpe import ByteBpe
from tests.llm import test_jaccard_join, test_substring_dedup
from tests.llm.support import DOCUMENT_SCHEMA, edge_case_rows, generate_text
from tests.support import assert_same_rows, get_dataset_path, write_parquet

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def texts():
    table = pq.read_table(f"{get_dataset_path('sf0.001')}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.best_inner_products, queries.TOP_INNER_PRODUCTS_SQL),
        (queries.texts_without_boilerplate, queries.TEXTS_WITHOUT_BOILERPLATE_SQL),
    ],
    ids=["inner products", "boilerplate"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{sample_dir}/{table}.parquet'"
        )
    result = query(spark, sample_dir)
    expected = connection.sql(statement)
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.fetchall())


def test_jaccard_and_substring_dedup_match_brute_force(spark, sample_dir, texts):
    rows = list(texts.items())
    assert_same_rows(
        queries.jaccard_clusters(spark, sample_dir).collect(),
        test_jaccard_join.brute_force_clusters(rows),
    )
    expected = [
        (
            doc_id,
            len(texts[doc_id].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, spans, deduplicated in test_substring_dedup.brute_force_dedup(
            rows, 400
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir).collect(), expected)


def test_token_and_shard_checksums_match_source_texts(spark, sample_dir, texts):
    tokenizer = ByteBpe.load().tokenizer
    token_ids = {
        doc_id: np.array(tokenizer.encode(text).ids, "<u4")
        for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            len(token_ids[doc_id]),
            sha256(token_ids[doc_id]).hexdigest(),
            sha256(texts[doc_id].encode()).hexdigest(),
        )
        for doc_id in texts
    ]
    assert_same_rows(queries.token_round_trip(spark, sample_dir).collect(), expected)
    shards = queries.balanced_shards(spark, sample_dir).collect()
    assert {row.doc_id: row.text_crc32 for row in shards} == {
        doc_id: zlib.crc32(texts[doc_id].encode()) for doc_id in texts
    }
    assert {row.shard for row in shards} == set(range(8))


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 3, 1),
        (queries.toxicity_scores, "toxic", 5, 0),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, tmp_path, query, label, folds, fold
):
    corpus_dir = get_dataset_path("sf0.1")
    true_labels = {
        row["doc_id"]: row[label]
        for row in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    }
    held_out = {
        doc_id
        for doc_id in true_labels
        if zlib.crc32(str(doc_id).encode()) % folds == fold
    }
    flipped_labels = [
        (doc_id, target ^ (doc_id in held_out))
        for doc_id, target in true_labels.items()
    ]
    write_parquet(
        tmp_path / "labels.parquet", flipped_labels, f"doc_id long, {label} int"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    scored = [
        row
        for row in query(spark, str(tmp_path)).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    assert {row.doc_id for row in scored} == held_out
    for target in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == target
                    for row in scored
                    if true_labels[row.doc_id] == target
                ]
            )
            >= 0.9
        )


def write_corpus(output_dir, rows: list[tuple], labels: list[tuple]) -> str:
    records = [
        (doc_id, text, None, source, len(text or ""), "theirs", 1)
        for doc_id, text, source in rows
    ]
    write_parquet(
        output_dir / "documents.parquet",
        records,
        f"{DOCUMENT_SCHEMA}, score string, key int",
    )
    write_parquet(output_dir / "labels.parquet", labels, LABEL_SCHEMA)
    return str(output_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = np.random.default_rng(7)
    bodies = [generate_text(rng, 100) for _ in range(120)]
    rows = [
        (n, f"{body}\n{bodies[0][:30]}", f"site{n % 6}")
        for n, body in enumerate(bodies)
    ]
    rows += [(200 + n, f"{bodies[n]} ka", "site0") for n in range(10)]
    rows += [
        (300 + n, generate_text(rng, 80).upper().replace(" ", "!! "), "site1")
        for n in range(40)
    ]
    labels = [(doc_id, int(doc_id < 300), 0) for doc_id, *_ in rows[::2]]
    corpus_dir = write_corpus(tmp_path / "corpus", rows + edge_case_rows(), labels)
    tokens = corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "work")).toArrow()

    *stages, _ = (
        pq.read_table(tmp_path / "work" / name) for name, _ in corpus_pipeline.STAGES
    )
    assert all(tuple(stage.column_names) == corpus_pipeline.COLUMNS for stage in stages)
    filtered, cleaned, deduplicated, mixed = (
        [row for row in stage.to_pylist() if row["doc_id"] in range(9000)]
        for stage in stages
    )
    assert sorted(row["doc_id"] for row in filtered) == [*range(120), *range(200, 210)]
    assert len(cleaned) == len(filtered) and all(
        row["n_chars"] == len(row["text"]) for row in cleaned
    )
    assert sorted((row["doc_id"], row["text"]) for row in deduplicated) == list(
        enumerate(bodies)
    )
    source_counts = Counter(row["source"] for row in mixed)
    assert max(source_counts.values()) > 4 * min(source_counts.values())
    decoded = ByteBpe.load().spellings.decode(tokens["token_ids"]).cast("string")
    assert Counter(decoded.to_pylist()) == Counter(stages[-1]["text"].to_pylist())


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
