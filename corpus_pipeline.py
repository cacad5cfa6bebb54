"""Corpus pipeline from raw documents to token ids: language filtering, deduplication, source mixing and tokenisation.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return rows of ``docs`` unchanged, preserving all columns
regardless of their names. Each stage drops rows with a null ``doc_id``, treats null text as empty, never truncates
long text, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from ovenbird.llm import exact_dedup, jobs, language, mixing, simhash
from ovenbird.llm.tables import read_corpus_table
from ovenbird.sources.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language filters on the labelled documents and drop documents that match no known language.

    Texts with no letters are dropped, as are all texts if no row has a ``lang``. Duplicate rows are preserved.
    """
    return language.keep_known_languages(docs, language.fit_language_filters(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the highest ``doc_id``."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash similarity, keeping one row with the lowest ``doc_id`` per cluster."""
    return simhash.drop_near_duplicates(
        docs, jobs.SHINGLE_WORDS, jobs.MAX_HAMMING_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of the words.

    Upsampled copies keep their id. A null source is treated as its own source, and texts with no words are dropped.
    """
    return mixing.mix_sources(
        docs,
        mixing.cycled_weights(*jobs.SOURCE_WEIGHTS),
        jobs.MIX_BUDGET,
        jobs.MAX_REPEATS,
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids, with digests of the ids and of their decoded text."""
    return jobs.compute_piece_encodings(docs)


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table in ``sf_dir``, materialising each stage's output."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
