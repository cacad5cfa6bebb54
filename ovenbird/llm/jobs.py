"""Jobs that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, expr, lower, lpad, sha2

from ovenbird.llm import (
    embedding_dedup,
    exact_dedup,
    language,
    licenses,
    mixing,
    pieces,
    simhash,
    token_files,
    warc,
)
from ovenbird.llm.segments import get_tokenizer_path
from ovenbird.llm.tables import is_held_out, read_corpus_table
from ovenbird.sources.scratch import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

MIN_COSINE = 0.95
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_REPEATS = 2


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for license phrases and notices."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and group, ignoring labels."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint (16 hex digits) and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def convert_archives(
    spark: SparkSession, arc_dir: str, out_dir: str, min_revisit_bytes: int = 0
) -> DataFrame:
    """Convert a directory of ARC files to WARC, deduplicating payloads, and return record counts per file."""
    return warc.convert_arc_to_warc(spark, arc_dir, out_dir, min_revisit_bytes)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring ASCII case."""
    return exact_dedup.find_exact_duplicate_groups(read_corpus_table(spark, data_dir))


def compute_piece_encodings(docs: DataFrame) -> DataFrame:
    """Return each document's SentencePiece IDs, token count, and SHA-256 digests of the IDs and decoded text."""
    return pieces.encode_and_decode(docs, get_tokenizer_path(PIECE_MODEL)).select(
        "doc_id",
        expr("octet_length(packed_ids) div 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token IDs and decoded text."""
    return compute_piece_encodings(read_corpus_table(spark, data_dir)).drop(
        "packed_ids"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on those outside the held-out set."""
    docs = read_corpus_table(spark, data_dir)
    filters = language.fit_language_filters(docs.filter(~is_held_out("doc_id")))
    predictions = language.identify_languages(docs, filters)
    return predictions.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score"
    )


def export_token_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back to report each document's offset, length and checksum."""
    token_dir = out_dir or new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir)
    token_files.tokenize_to_files(
        docs, token_dir, get_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT_ID
    )
    stored_tokens = token_files.read_token_files(spark, token_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("packed_ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    docs = read_corpus_table(spark, data_dir)
    plan = mixing.plan_mix(
        docs, mixing.cycled_weights(*SOURCE_WEIGHTS), MIX_BUDGET, MAX_REPEATS
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
