"""Predefined queries over a corpus directory. Each applies one operator to a full table and returns per-row results."""

from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, crc32, length, lit, sha2

from spendsieve.llm.arrays import flatten_lists
from spendsieve.llm.bpe import ByteBpe, decode_documents, encode_documents
from spendsieve.llm.corpus import (
    read_documents,
    read_embeddings,
    read_labels,
    text_bytes,
)
from spendsieve.llm.jaccard_join import cluster_near_duplicates
from spendsieve.llm.line_dedup import remove_boilerplate
from spendsieve.llm.mixing import plan_mix
from spendsieve.llm.mtree import top_inner_products
from spendsieve.llm.multi_index_hashing import nearest_neighbours
from spendsieve.llm.quality import QualityModel, score_quality, train_quality_model
from spendsieve.llm.sharding import assign_shards
from spendsieve.llm.substring_dedup import remove_repeated_passages
from spendsieve.llm.tasks import make_arrow_udf
from spendsieve.llm.toxicity import score_toxicity, train_toxicity_model
from spendsieve.llm.training import in_fold

# Mixing weights, assigned cyclically to the sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 8
# (number of folds, index of the fold held out from training)
QUALITY_HOLDOUT = (3, 1)
TOXICITY_HOLDOUT = (5, 0)


def approximate_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 approximate nearest neighbours by cosine similarity for every 50th id, using multi-index hashing."""
    vectors = read_embeddings(spark, data_dir)
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 highest integer inner products for every 100th id."""
    vectors = read_embeddings(spark, data_dir)
    return top_inner_products(
        vectors, vectors.filter("vec_id % 100 = 0"), k=10, scale=1024
    )


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_inner_product(query.components, other.components)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id % 100 = 0 AND query.vec_id != other.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from every document."""
    return remove_boilerplate(read_documents(spark, data_dir)).select(
        "doc_id", "text", "n_lines", "n_lines_removed"
    )


TEXTS_WITHOUT_BOILERPLATE_SQL = """
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents WHERE text != ''
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM (SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
), judged AS (
    SELECT trimmed, trimmed != '' AND count(DISTINCT [source]) >= 5 AS goes FROM lines GROUP BY trimmed
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text,
        count(*) AS n_lines, count(*) FILTER (goes) AS n_lines_removed
    FROM lines JOIN judged USING (trimmed)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(cleaned.text, documents.text) AS text, coalesce(n_lines, 0) AS n_lines,
    coalesce(n_lines_removed, 0) AS n_lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with at most three epochs per source."""
    return plan_mix(
        read_documents(spark, data_dir), SOURCE_WEIGHTS, share=1.0, max_epochs=3
    ).usage()


def train_corpus_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on the corpus labels, excluding the holdout fold."""
    return train_quality_model(
        docs,
        read_labels(docs.sparkSession, data_dir).filter(~in_fold(*QUALITY_HOLDOUT)),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    docs = read_documents(spark, data_dir)
    scored = score_quality(docs, train_corpus_quality_model(docs, data_dir))
    return scored.select(
        "doc_id", in_fold(*QUALITY_HOLDOUT).alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes; return per-document counts and a hash of the kept bytes."""
    return remove_repeated_passages(
        read_documents(spark, data_dir), min_bytes=400
    ).select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        (length(text_bytes()) - length("kept_bytes")).cast("long").alias("n_removed"),
        array_size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*TOXICITY_HOLDOUT)
    scored = score_toxicity(
        docs, train_toxicity_model(docs, read_labels(spark, data_dir).filter(~held_out))
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def jaccard_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return cluster_near_duplicates(
        read_documents(spark, data_dir), words_per_shingle=5, percent=80
    )


def _hash_token_ids(token_ids: pa.Array) -> pa.Array:
    flat_ids, offsets = flatten_lists(token_ids)
    packed = flat_ids.to_numpy().astype("<u4")
    return pa.array(
        [sha256(packed[start:stop]).hexdigest() for start, stop in pairwise(offsets)],
        pa.string(),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning its token count and hashes of the token ids and decoded bytes."""
    tokenizer = ByteBpe.load(vocabulary)
    return decode_documents(
        encode_documents(read_documents(spark, data_dir), tokenizer), tokenizer
    ).select(
        "doc_id",
        array_size("token_ids").cast("long").alias("n_tokens"),
        make_arrow_udf(spark, _hash_token_ids, "string")("token_ids").alias(
            "ids_sha256"
        ),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of eight shards, and add a checksum of its text.

    Shards are balanced by bytes, as recorded in ``law``. Adding a shard would move every boundary, so ``grown_shard``
    is always null.
    """
    return assign_shards(
        read_documents(spark, data_dir).select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        "size",
        crc32(text_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
