"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and are
interleaved with one bit per language in each slot, so ANDing an n-gram's slots gives a bitmask of all languages that
contain it. A text is assigned the language with the most hits, after correcting for the false positive rate of that
language's filter.
"""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    desc,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    shiftright,
)

from ovenbird.llm.batches import (
    get_offsets,
    get_data_buffer,
    map_slices,
    cache_per_worker,
    make_text_udf,
)
from ovenbird.llm.texts import select_texts_with_id, sanitize_text
from ovenbird.sources.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
NUM_PROBES = 3

# The filters take ``2 ** slot_bits / 8`` bytes per language: at most 128 MiB with the default size.
MAX_LANGUAGES = 1024

_PROBE_BITS = 64 // NUM_PROBES
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHARS_PER_CHUNK = 1 << 16
_MAX_BUFFERED_COUNTS = 1 << 22


class LanguageFilters(NamedTuple):
    """Fitted filters: languages by descending training size, a language bitmask per slot, and false positive rates."""

    languages: list[str]
    slots: np.ndarray
    false_positive_rates: np.ndarray


def fit_language_filters(
    train_docs: DataFrame,
    min_freq: float = 5e-6,
    min_freq_ratio: float = 0.2,
    slot_bits: int = 20,
) -> LanguageFilters:
    """Fit a Bloom filter per language on the ``text`` of all rows with a non-null ``lang``.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_freq``, which bounds the
    number of entries, and at least ``min_freq_ratio`` times its frequency in any other language, which stops
    mislabelled and mixed-language documents from polluting every filter. Duplicate rows are each counted. Languages
    whose training text has no letters are skipped.
    """
    if not 6 <= slot_bits <= _PROBE_BITS:
        raise ValueError(f"slot_bits must be from 6 to {_PROBE_BITS}")
    rows = train_docs.filter(isnotnull("lang")).select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    partial_counts = map_slices(
        rows, "text", _count_ngrams, "lang string, gram long, uses long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    )
    totals = counts.groupBy("lang").agg(F.sum("uses").alias("total"))
    ranked = totals.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
    if len(ranked) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = [row.lang for row in ranked]

    lang_idx = (
        array_position(lit(languages).cast("array<string>"), col("lang")).cast("int")
        - 1
    )
    freq = col("uses") / get(
        lit([row.total for row in ranked]).cast("array<long>"), lang_idx
    )
    selected_ngrams = (
        counts.select(lang_idx.alias("language"), "gram", freq.alias("share"))
        .filter(col("share") >= min_freq)
        .withColumn("highest", F.max("share").over(Window.partitionBy("gram")))
        .filter(col("share") >= min_freq_ratio * col("highest"))
    )
    probes = [
        shiftright("gram", probe * _PROBE_BITS).bitwiseAND(2**slot_bits - 1)
        for probe in range(NUM_PROBES)
    ]
    bitsets = (
        selected_ngrams.select("language", explode(array(*probes)).alias("slot"))
        .groupBy("language", shiftright("slot", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits"))
        .toArrow()
    )
    planes = np.zeros((len(languages), 2**slot_bits // 64), "<i8")
    planes[bitsets["language"].to_numpy(), bitsets["word"].to_numpy()] = bitsets[
        "bits"
    ].to_numpy()
    return _build_bit_sliced_filters(languages, planes.view(np.uint8))


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row of ``docs``, based only on its text.

    The score, from 0 to 1, is the fraction of the text's n-grams found in that language's filter, corrected for false
    positives. Ties go to the language with more training text. Null texts and texts with no letters get ``und`` and a
    score of 0, as do all texts if ``filters`` has no languages.
    """
    prediction = _predict_language(docs.sparkSession, filters, col("text"))
    return (
        select_texts_with_id(docs)
        .select("doc_id", prediction.alias("guess"))
        .select("doc_id", "guess.*")
    )


def keep_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.2
) -> DataFrame:
    """Drop rows predicted as ``und`` or scoring below ``min_score``. Does not shuffle."""
    pred = _predict_language(docs.sparkSession, filters, sanitize_text())
    return docs.filter(
        isnotnull("doc_id")
        & (pred["lang_pred"] != UNDETERMINED)
        & (pred["score"] >= min_score)
    )


def _build_bit_sliced_filters(
    languages: list[str], planes: np.ndarray
) -> LanguageFilters:
    """Transpose the per-language bit arrays into one language bitmask per slot."""
    slots = np.zeros((8 * planes.shape[1], -(-len(languages) // 8)), np.uint8)
    for lang_idx, plane in enumerate(planes):
        slots[:, lang_idx // 8] |= (
            np.unpackbits(plane, bitorder="little") << lang_idx % 8
        )
    fill_ratios = np.bitwise_count(planes).sum(axis=1) / len(slots)
    return LanguageFilters(languages, slots, fill_ratios**NUM_PROBES)


def _predict_language(
    spark: SparkSession, filters: LanguageFilters, text: Column
) -> Column:
    get_filters = cache_per_worker(spark, lambda: filters)
    return make_text_udf(
        spark,
        lambda texts: _classify_texts(get_filters(), texts),
        "lang_pred string, score double",
    )(text)


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of character n-gram hashes (n >= 2), with the index of the word each n-gram came from.

    Letters are lowercased. Any other character is a separator, allowed only at the start or end of an n-gram.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.cast(pa.string())), r"[^\pL\pM]+", " "
    )
    padded = pc.binary_join_element_wise("", normalized, "", " ")
    word_ends = np.cumsum(pc.utf8_length(padded).to_numpy())
    joined = get_data_buffer(padded).tobytes().decode()
    for start in range(0, len(joined), _CHARS_PER_CHUNK):
        size = min(_CHARS_PER_CHUNK, len(joined) - start)
        window = joined[start : start + size + MAX_NGRAM_LENGTH].ljust(
            size + MAX_NGRAM_LENGTH
        )
        code_points = np.frombuffer(window.encode("utf-32-le"), "<u4").astype(np.uint64)
        is_letter = code_points != ord(" ")
        word_ids = np.searchsorted(word_ends, np.arange(start, start + size), "right")
        hashes = code_points[:size] * _HASH_MULTIPLIER
        is_valid = is_letter[:size] | is_letter[1 : size + 1]
        for offset in range(1, MAX_NGRAM_LENGTH):
            hashes = (hashes ^ code_points[offset : offset + size]) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
            yield hashes[is_valid].view(np.int64), word_ids[is_valid]
            is_valid &= is_letter[offset : offset + size]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            words, word_counts = (
                pc.ascii_split_whitespace(texts).flatten().value_counts().flatten()
            )
            for counts in _aggregate_ngram_counts(
                (hashes, word_counts.to_numpy()[word_ids])
                for hashes, word_ids in _hash_ngrams(words)
            ):
                yield pa.repeat(lang, len(counts)), *(
                    column.combine_chunks() for column in counts.columns
                )


def _aggregate_ngram_counts(
    chunks: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.Table]:
    """Yield partial counts per n-gram, aggregating at most ``_MAX_BUFFERED_COUNTS`` rows at a time."""
    for chunk_group in batched(chunks, _MAX_BUFFERED_COUNTS // _CHARS_PER_CHUNK):
        table = pa.Table.from_batches(
            [pa.record_batch(list(chunk), ["gram", "uses"]) for chunk in chunk_group]
        )
        yield table.group_by("gram", use_threads=False).aggregate(
            [("uses", "sum")]
        ).select(["gram", "uses_sum"])


def _classify_texts(filters: LanguageFilters, texts: pa.Array) -> pa.StructArray:
    num_languages = len(filters.languages)
    tokenized = pc.ascii_split_whitespace(texts)
    words = tokenized.flatten().dictionary_encode()
    text_offsets = get_offsets(tokenized)
    indices = words.indices.to_numpy()
    chunks = [
        (_lookup_language_masks(filters, hashes), word_ids)
        for hashes, word_ids in _hash_ngrams(words.dictionary)
        if len(hashes)
    ]

    def count_per_text(lang_idx: int | None) -> np.ndarray:
        """Count a language's filter hits (all n-grams if ``None``) once per distinct word, then sum them per text."""
        per_word = np.zeros(len(words.dictionary), np.int64)
        for masks, word_ids in chunks:
            hit_word_ids = (
                word_ids
                if lang_idx is None
                else word_ids[masks[:, lang_idx // 8] & 1 << lang_idx % 8 > 0]
            )
            counts = np.bincount(hit_word_ids - word_ids[0])
            per_word[word_ids[0] : word_ids[0] + len(counts)] += counts
        return np.diff(np.append(0, np.cumsum(per_word[indices]))[text_offsets])

    ngram_counts = np.maximum(count_per_text(None), 1)
    is_classifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    ) & (num_languages > 0)
    best_lang_idx = np.where(is_classifiable, 0, num_languages)
    best_scores = np.zeros(len(texts))
    for lang_idx, fp_rate in enumerate(filters.false_positive_rates):
        scores = np.round(
            (count_per_text(lang_idx) / ngram_counts - fp_rate)
            / max(1 - fp_rate, 1e-9),
            12,
        )
        is_better = is_classifiable & (scores > best_scores)
        best_lang_idx[is_better], best_scores[is_better] = lang_idx, scores[is_better]
    labels = pa.array([*filters.languages, UNDETERMINED]).take(best_lang_idx)
    return pa.StructArray.from_arrays(
        [labels, pa.array(best_scores)], ["lang_pred", "score"]
    )


def _lookup_language_masks(filters: LanguageFilters, hashes: np.ndarray) -> np.ndarray:
    slot_indices = (
        hashes >> probe * _PROBE_BITS & len(filters.slots) - 1
        for probe in range(NUM_PROBES)
    )
    return np.bitwise_and.reduce(
        [filters.slots.take(indices, axis=0) for indices in slot_indices]
    )
