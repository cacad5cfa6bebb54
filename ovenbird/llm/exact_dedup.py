"""Exact deduplication with content-defined chunking, using only built-in DataFrame functions.

Texts are split into chunks at content-defined boundaries. The distinct chunks are shuffled once to check for hash
collisions. Each document is then represented by its chunk *recipe*, the ordered list of its chunk IDs, which is a few
percent of its size. Equal recipes guarantee equal texts, even if hashes collide.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ovenbird.functions.evaluation import let_bind, with_pushdown_barrier
from ovenbird.llm.texts import select_texts_with_id, filter_kept_documents, lower_ascii
from ovenbird.operators.joins import skew_safe_join, join_with_match_flag
from ovenbird.sources.scratch import materialize

# A span extends to the next period or newline, up to 256 characters. On average, one in SPANS_PER_CHUNK ends a chunk.
SPAN_PATTERN = r"(?s).[^.\n]{0,255}+"
SPANS_PER_CHUNK = 16


def split_content_chunks(text: Column) -> Column:
    """Split text into one or more chunks, breaking after each span whose hash is a multiple of ``SPANS_PER_CHUNK``.

    Each boundary depends only on its own span, so an edit does not change the surrounding chunks.
    """

    def build_chunks(spans: Column) -> Column:
        ends = transform(
            spans, lambda span, i: when(xxhash64(span) % SPANS_PER_CHUNK == 0, i + 1)
        )
        inner_ends = F.filter(ends, lambda end: end < size(spans))
        return let_bind(
            array_append(inner_ends, size(spans)),
            lambda boundaries: concat_spans(spans, boundaries),
        )

    def concat_spans(spans: Column, boundaries: Column) -> Column:
        def build_chunk(end: Column, chunk_idx: Column) -> Column:
            start = zeroifnull(get(boundaries, chunk_idx - 1))
            return concat_ws("", F.slice(spans, start + 1, end - start))

        return transform(boundaries, build_chunk)

    return let_bind(regexp_extract_all(text, lit(SPAN_PATTERN), 0), build_chunks)


def chunk_hash(chunk: Column) -> Column:
    """Return the hash used as a chunk's candidate ID."""
    return xxhash64(chunk)


def build_chunk_recipes(docs: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Return ``doc_id``, ``text_sha256``, ``recipe`` and the row count (``rows``) for each distinct ID and text.

    A chunk's ID is its hash, provided no other chunk in the corpus has the same hash. On a collision, the ID also
    includes the chunk's hex-encoded bytes.
    """
    text = lower_ascii(col("text")) if ignore_case else col("text")
    texts = select_texts_with_id(docs).withColumn("text", with_pushdown_barrier(text))
    chunks = (
        texts.withColumn("text_sha256", sha2("text", 256))
        .select(
            "doc_id",
            "text_sha256",
            posexplode(split_content_chunks(col("text"))).alias("position", "chunk"),
        )
        .withColumn("hash", chunk_hash(col("chunk")))
    )
    chunks_per_hash = (
        chunks.select("chunk")
        .distinct()
        .groupBy(chunk_hash(col("chunk")).alias("hash"))
        .count()
    )
    colliding_hashes = materialize(chunks_per_hash.filter("count > 1").select("hash"))
    chunk_id = concat_ws(":", F.hex("hash"), when(col("contested"), F.hex("chunk")))
    recipe_entries = join_with_match_flag(
        chunks, colliding_hashes, "hash", "contested"
    ).select(
        "doc_id",
        "text_sha256",
        struct("position", chunk_id.alias("identifier")).alias("step"),
    )
    return recipe_entries.groupBy("doc_id", "text_sha256").agg(
        sort_array(collect_set("step"))["identifier"].alias("recipe"),
        count_if(col("step.position") == 0).alias("rows"),
    )


def find_exact_duplicate_groups(docs: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Each group of equal texts keeps its highest ``doc_id``. ``ignore_case`` lowercases A-Z only, before comparing and
    hashing. Null text is treated as empty. Duplicate rows each count toward ``group_size`` and get the same result.
    """
    recipes = materialize(build_chunk_recipes(docs, ignore_case))
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.sum("rows").alias("group_size")
    )
    rows = skew_safe_join(recipes, groups, "recipe").withColumn(
        "repeat", explode(sequence(lit(1), "rows"))
    )
    return rows.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping a single row with the highest ``doc_id`` in each group."""
    return filter_kept_documents(docs, find_exact_duplicate_groups(docs, ignore_case))
