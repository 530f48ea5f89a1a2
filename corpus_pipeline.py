"""Prepare training data: quality filtering, near-duplicate and repeated-passage removal, source mixing, tokenization.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory. All stages except the
last preserve the input columns, regardless of their names. No stage truncates long texts, and empty input produces
empty output. Run with ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from curul.llm.bpe import encode_texts
from curul.llm.jobs import (
    TRAINING_MIX,
    source_to_domain,
    train_quality_ranker,
    read_table,
)
from curul.llm.mixing import mix_sources
from curul.llm.near_duplicates import with_duplicate_class
from curul.llm.quality import with_strength, with_verdict
from curul.llm.substrings import remove_repeated_passages
from curul.llm.tables import AliasedFrame, materialise_result
from curul.llm.vocabulary import Vocabulary
from curul.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality ranker. Nothing is dropped unless both label classes are present.

    Null text is scored as empty text. Identical texts get the same result regardless of their other columns.
    """
    aliased = AliasedFrame(docs, exposed=["doc_id", "text"])
    ranker = train_quality_ranker(spark, sf_dir, aliased.frame)
    return aliased.restore(
        with_verdict(with_strength(aliased.frame, ranker), ranker).filter("accepted")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster, ordering null IDs last.

    Exact duplicate rows are reduced to one. Null, empty and blank texts all form a single cluster.
    """
    aliased = AliasedFrame(docs, exposed=["doc_id", "text"])
    return aliased.restore(with_duplicate_class(aliased.frame).filter("kept"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 35-word passage, update ``n_chars``, and drop documents whose words are all removed.

    Null, empty and short texts are unchanged, as are nulls in other columns. Duplicate rows count as repetitions.
    """
    aliased = AliasedFrame(docs, exposed=["text", "n_chars"])
    cleaned_df = remove_repeated_passages(aliased.frame).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return aliased.restore(cleaned_df.withColumn("n_chars", n_chars))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample the training mix, limited to one epoch to avoid reintroducing duplicates.

    Texts with no words are excluded, a null language or source is its own category, and duplicate rows rank equally.
    """
    aliased = AliasedFrame(docs, exposed=["doc_id", "text", "lang", "source"])
    with_domain_df = aliased.frame.withColumn("domain", source_to_domain(col("source")))
    return aliased.restore(
        mix_sources(with_domain_df, replace(TRAINING_MIX, max_epochs=1))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs and counts, overwriting any existing columns with the same names.

    All rows are preserved, including duplicates. Null or empty text produces no tokens.
    """
    return encode_texts(docs, Vocabulary(spark))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_target_weights),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
