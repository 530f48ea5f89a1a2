"""Jobs that run the operators with production settings on a folder of corpus tables.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``. Jobs return row-level
results, with long values replaced by digests.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    trim,
    when,
)

from curul.llm.bpe import decode_tokens, encode_texts
from curul.llm.capture_index import build_capture_index
from curul.llm.grid_join import with_embedding_links
from curul.llm.language_model import score_texts, train_language_model
from curul.llm.mixing import Level, Recipe, mix_sources
from curul.llm.near_duplicates import with_duplicate_class
from curul.llm.neighbours import build_index, search_index
from curul.llm.quality import (
    Ranker,
    fit_ranker,
    preferences_from_labels,
    with_strength,
    with_verdict,
)
from curul.llm.substrings import remove_repeated_passages
from curul.llm.tables import materialise
from curul.llm.url_filters import (
    Rule,
    longest_matching_rule,
    extract_host,
    classify_urls,
    looks_like_junk,
    path_of,
)
from curul.llm.vocabulary import Vocabulary
from curul.llm.warc_files import read_archives, write_archives
from curul.sources.scratch import create_scratch_folder

URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# Sources for each domain other than general web text, and the target proportions of the training mix.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7", "src8"),
}
TRAINING_MIX = Recipe(
    levels=(
        Level("domain", {"web": 0.55, "news": 0.25, "books": 0.2}),
        Level("lang", {"en": 0.55}, default=0.15),
        Level("source"),
    ),
    corpus_share=0.8,
    max_epochs=2,
)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus folder."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def source_to_domain(source: Column) -> Column:
    """Map a source to its domain, defaulting to ``web``."""
    domain_cases = (
        when(source.isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return coalesce(*domain_cases, lit("web"))


def train_quality_ranker(spark: SparkSession, source: str, docs: DataFrame) -> Ranker:
    """Train the quality ranker on the labelled documents, excluding the 25% holdout set."""
    labels = read_table(spark, source, "labels").filter(~_held_out_for_quality())
    return fit_ranker(docs, preferences_from_labels(labels))


def nearest_embeddings(
    spark: SparkSession, source: str, k: int = 20, factor: float = 1.25
) -> DataFrame:
    """Find the top ``k`` other embeddings by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, source, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(col("vec_id") % 20 == 0), k, factor
    )


def archived_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to ``target`` or a scratch folder, then read them back and index them."""
    pages = read_table(spark, source, "pages").select("page_id", "url", "html")
    index = build_capture_index(
        read_archives(
            write_archives(pages, target or create_scratch_folder(spark)),
            payloads=False,
        )
    )
    return index.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture",
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove repeated 35-word passages and return each document's word counts and a digest of its remaining text."""
    cleaned = remove_repeated_passages(_read_texts(spark, source))
    normalised_text = trim(
        regexp_replace(
            coalesce("text", lit("")), r"[\x09-\x0D\x20]{2,}|[\x09-\x0D]", " "
        )
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out from training."""
    docs = _read_texts(spark, source)
    ranker = train_quality_ranker(spark, source, docs)
    scored = with_verdict(materialise(with_strength(docs, ranker).drop("text")), ranker)
    held_out = _held_out_for_quality()
    predicted = col("accepted").cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_round_trip(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""

    @arrow_udf("string")
    def hash_token_ids(sequences: pa.Array) -> pa.Array:
        ids = sequences.values.to_numpy().astype("<u4")
        offsets = sequences.offsets.to_pylist()
        return pa.array(
            [
                hashlib.sha256(ids[start:end]).hexdigest()
                for start, end in zip(offsets, offsets[1:])
            ],
            pa.string(),
        )

    vocabulary = Vocabulary(spark, tokenizer)
    return decode_tokens(
        encode_texts(_read_texts(spark, source), vocabulary), vocabulary
    ).select(
        "doc_id",
        "n_tokens",
        hash_token_ids("token_ids").alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        "n_chunks",
        "n_shared_chunks",
    )


def training_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per occurrence of a document in the training mix, with the number of tokens it contributes."""
    docs = read_table(spark, source, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    mixed = mix_sources(
        docs.withColumn("domain", source_to_domain(col("source"))), TRAINING_MIX
    )
    return mixed.select(
        "doc_id",
        "domain",
        "lang",
        "source",
        "epoch",
        "draw",
        "n_tokens",
        "budgeted_tokens",
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a trigram language model trained on 90% of the documents."""
    docs = _read_texts(spark, source).withColumn("held_out", _in_fold(0, of=10))
    model = train_language_model(docs.filter("NOT held_out"))
    train_tokens = lit(model.scorer.tokens).cast("bigint").alias("train_tokens")
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page's URL. Templates are trained on rule labels, falling back to a content heuristic."""
    pages = read_table(spark, source, "pages")
    url = col("url")
    is_blocked = (
        longest_matching_rule(extract_host(url), path_of(url), URL_RULES)["verdict"]
        == "block"
    )
    labels = pages.select(
        "url", coalesce(is_blocked, looks_like_junk(col("html"))).alias("bad")
    )
    return classify_urls(pages.select("page_id", "url"), labels, URL_RULES).drop("url")


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate class and whether deduplication keeps the document."""
    return with_duplicate_class(_read_texts(spark, source)).select(
        "doc_id", "class_id", "kept"
    )


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return each embedding's link count (cosine >= 0.95), connected component and whether deduplication keeps it."""
    return with_embedding_links(
        read_table(spark, source, "embeddings").select("vec_id", "embedding")
    ).drop("embedding")


JOBS = (
    nearest_embeddings,
    archived_pages,
    repeated_passages,
    quality_scores,
    token_round_trip,
    training_mix,
    language_model_scores,
    url_verdicts,
    near_duplicate_documents,
    near_duplicate_embeddings,
)


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, where ``of`` is the number of folds. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _held_out_for_quality() -> Column:
    return _in_fold(2, of=4)
