"""Pipeline that converts raw documents to training tokens: filter, clean, deduplicate, mix and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes the Spark session, the output of the previous stage, and the corpus directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from spendsieve.llm.bpe import ByteBpe, encode_documents
from spendsieve.llm.corpus import read_documents
from spendsieve.llm.jaccard_join import drop_near_duplicates
from spendsieve.llm.line_dedup import remove_boilerplate
from spendsieve.llm.mixing import plan_mix
from spendsieve.llm.quality import filter_by_quality_score
from spendsieve.llm.queries import SOURCE_WEIGHTS, train_corpus_quality_model
from spendsieve.runtime import build_session, new_scratch_path

# Output columns of every stage except the last. All other input columns are dropped, regardless of name.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels. Keep all rows if there are no labels.

    Null text is scored as empty text, and duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality_score(
        docs.select(*COLUMNS), train_corpus_quality_model(docs, sf_dir)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and recompute ``n_chars``. Rows are kept even if their text becomes empty."""
    cleaned_df = remove_boilerplate(docs.select(*COLUMNS))
    n_chars = when(col("n_lines_removed") > 0, length("text")).otherwise(col("n_chars"))
    return cleaned_df.withColumn("n_chars", n_chars).select(*COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` in each group of exact or near duplicates. Documents with no words are all kept."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights, in training order. Documents with no words are dropped."""
    return plan_mix(docs.select(*COLUMNS), SOURCE_WEIGHTS).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row as token IDs, including duplicates. Null or empty text produces no tokens."""
    encoded_df = encode_documents(
        docs.select(*COLUMNS), ByteBpe.load(), with_offsets=False
    )
    return encoded_df.selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(array_size(token_ids)) AS n_tokens",
        "token_ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", deduplicate),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus and return the final output. An empty corpus produces no rows.

    Each stage's output is written as Parquet under ``work_dir`` (by default a new directory in
    ``spark.checkpoint.dir``) and read back, so losing an executor recomputes at most part of one stage.
    """
    output_dir = work_dir or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn a corpus into training tokens.")
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder, which gets one Parquet table per stage"
    )
    options = parser.parse_args()
    run(build_session(), options.corpus, options.output)
