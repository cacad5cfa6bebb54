"""License scanning via an exact set-similarity join of text blocks and notice templates, using only DataFrame functions.

A block matches a template if it contains a given fraction of the template's distinct words. The words on both sides
are sorted by ascending corpus frequency and joined on their prefixes only (Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection", 2008). The prefix, length and positional filters prune only pairs that cannot match.

Texts are read once. The size of collected and broadcast data is bounded by the templates, not by the corpus.
"""

import json
import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    flatten,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from ovenbird.functions.evaluation import with_pushdown_barrier
from ovenbird.llm.license_notices import PHRASES, TEMPLATES
from ovenbird.llm.texts import select_texts_with_id, lower_ascii
from ovenbird.operators.joins import skew_safe_join
from ovenbird.sources.scratch import materialize

# A word is a run of digits, a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Blocks end at sentence boundaries or blank lines, so a notice wrapped over several lines stays in one block.
BLOCK_END_PATTERN = r"[.!?]\s|\n[ \t\r]*+\n"

CONTAINMENT_THRESHOLD = 0.85

_PREFIX_INDEX_SCHEMA = "array<struct<token string, template int, label string, wanted array<string>, needed int, template_at int>>"

type Templates = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Templates = TEMPLATES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return the license labels found in the text of each row of ``docs``, ignoring ASCII case.

    ``n_base`` counts occurrences of ``phrases`` as consecutive words. ``first_word`` and ``last_word`` are the 0-based
    offsets of the first and last occurrence among the ``n_words`` words. ``base_labels`` holds the phrase labels and
    ``labels`` adds those of matching ``templates``; both are sorted and comma-separated. ``score`` is 1 if a phrase
    matches, otherwise the highest containment of a matching template. Null, empty or unmatched texts get no labels,
    null offsets and a score of 0. Rows with the same ID share their template matches.
    """
    tokenized = _split_into_blocks(docs).withColumn(
        "words", with_pushdown_barrier(flatten("blocks"))
    )
    scanned = materialize(
        tokenized.withColumn(
            "places", with_pushdown_barrier(_find_phrase_matches(col("words"), phrases))
        ).select(
            "doc_id",
            size("words").cast("long").alias("n_words"),
            size("places").cast("long").alias("n_base"),
            array_min("places.start").cast("long").alias("first_word"),
            array_max("places.start").cast("long").alias("last_word"),
            array_distinct("places.label").alias("base"),
            _filter_template_words(col("blocks"), templates).alias("blocks"),
        )
    )
    matches = _containment_join(scanned, templates, threshold)
    doc_matches = matches.groupBy("doc_id").agg(
        collect_set("label").alias("added"), F.max("containment").alias("best")
    )
    return skew_safe_join(scanned, doc_matches, "doc_id").select(
        *("doc_id", "n_words", "n_base", "first_word", "last_word"),
        concat_ws(",", sort_array("base")).alias("base_labels"),
        concat_ws(
            ",", sort_array(array_union("base", coalesce("added", "base")))
        ).alias("labels"),
        when(col("n_base") > 0, 1.0).otherwise(zeroifnull("best")).alias("score"),
    )


def find_matching_blocks(
    docs: DataFrame,
    templates: Templates = TEMPLATES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``block`` and ``template`` (0-based indices), ``label`` and ``containment`` for each match.

    Templates with no words never match. Matches from duplicate rows are returned once.
    """
    blocks = _split_into_blocks(docs).select(
        "doc_id", _filter_template_words(col("blocks"), templates).alias("blocks")
    )
    return _containment_join(materialize(blocks), templates, threshold)


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _split_into_blocks(docs: DataFrame) -> DataFrame:
    blocks = split(lower_ascii(col("text")), BLOCK_END_PATTERN)
    words = transform(
        blocks, lambda block: regexp_extract_all(block, lit(WORD_PATTERN), 0)
    )
    return select_texts_with_id(docs).select(
        "doc_id", with_pushdown_barrier(words).alias("blocks")
    )


def _find_phrase_matches(words: Column, phrases: Mapping[str, str]) -> Column:
    def find_phrase(phrase: list[str], label: str) -> Column:
        def match_at(word: Column, pos: Column) -> Column:
            tail_conditions = (
                get(words, pos + offset) == token
                for offset, token in enumerate(phrase[1:], 1)
            )
            occurrence = struct(pos.alias("start"), lit(label).alias("label"))
            return when(reduce(and_, tail_conditions, word == phrase[0]), occurrence)

        return when(
            array_contains(words, phrase[0]), array_compact(transform(words, match_at))
        ).otherwise(no_matches)

    no_matches = array().cast("array<struct<start int, label string>>")
    return concat(
        no_matches,
        *(
            find_phrase(_tokenize(phrase), label)
            for phrase, label in phrases.items()
            if _tokenize(phrase)
        ),
    )


def _filter_template_words(blocks: Column, templates: Templates) -> Column:
    """Keep each block's distinct words that are in the template vocabulary. Other words cannot add to an overlap."""
    vocabulary = sorted({word for _, text in templates for word in _tokenize(text)})
    return transform(
        blocks,
        lambda block: array_distinct(
            F.filter(block, lambda word: word.isin(vocabulary))
        ),
    )


def _containment_join(
    doc_blocks: DataFrame, templates: Templates, threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    blocks = doc_blocks.select("doc_id", posexplode("blocks").alias("block", "tokens"))
    frequencies = dict(
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    vocabulary = {word for _, text in templates for word in _tokenize(text)}
    tokens_by_freq = sorted(
        vocabulary, key=lambda word: (frequencies.get(word, 0), word)
    )
    entries = _build_prefix_index(templates, tokens_by_freq, threshold)
    index = doc_blocks.sparkSession.range(1).select(
        inline(from_json(lit(json.dumps(entries)), _PREFIX_INDEX_SCHEMA))
    )

    min_overlap = min((entry["needed"] for entry in entries), default=1)
    indexed_tokens = sorted({entry["token"] for entry in entries})
    probes = (
        blocks.filter(
            (size("tokens") >= min_overlap)
            & exists("tokens", lambda token: token.isin(indexed_tokens))
        )
        .withColumn(
            "tokens",
            array_intersect(lit(tokens_by_freq).cast("array<string>"), "tokens"),
        )
        .select(
            "*",
            posexplode(F.slice("tokens", 1, size("tokens") - min_overlap + 1)).alias(
                "block_at", "token"
            ),
        )
    )
    candidates = (
        probes.join(broadcast(index), "token")
        .filter("size(tokens) >= needed")
        .groupBy("doc_id", "block", "tokens", "template", "label", "wanted", "needed")
        .agg(
            count("*").alias("shared"),
            *(F.max(column).alias(column) for column in ("block_at", "template_at")),
        )
        .filter(
            "shared + least(size(tokens) - block_at, size(wanted) - template_at) - 1 >= needed"
        )
    )
    overlap = size(array_intersect("tokens", "wanted"))
    return candidates.filter(overlap >= col("needed")).select(
        "doc_id",
        "block",
        "template",
        "label",
        (overlap / size("wanted")).alias("containment"),
    )


def _build_prefix_index(
    templates: Templates, tokens_by_freq: list[str], threshold: float
) -> list[dict]:
    """Index each template's rarest tokens, using a prefix long enough that any matching block must contain one."""
    ranks = {word: rank for rank, word in enumerate(tokens_by_freq)}
    entries = []
    for template_idx, (label, text) in enumerate(templates):
        tokens = sorted(set(_tokenize(text)), key=ranks.get)
        required_overlap = math.ceil(Fraction(str(threshold)) * len(tokens))
        template = {
            "template": template_idx,
            "label": label,
            "wanted": tokens,
            "needed": required_overlap,
        }
        prefix = tokens[: len(tokens) - required_overlap + 1]
        entries += [
            {**template, "token": token, "template_at": pos}
            for pos, token in enumerate(prefix)
        ]
    return entries
