"""Mix sources to target weights with systematic sampling, using only built-in DataFrame functions.

Each document's expected copy count is ``target / source_size``. These counts are accumulated per source from a random
offset, and a document is sampled once for each integer that the cumulative sum crosses at that document. Documents
are sorted by size, so a source's sampled word count differs from its target by at most its longest document.

The sums use exact decimals over bounded blocks, so large sources span many tasks and results are deterministic.
"""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    when,
    xxhash64,
)

from ovenbird.llm.texts import select_texts_with_id, sanitize_text
from ovenbird.operators.joins import skew_safe_join
from ovenbird.operators.running import running, total
from ovenbird.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_DECIMAL_TYPE = "decimal(27,12)"


def cycled_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to the sources in code point order, with the null source last."""
    return get(lit(list(weights)), (col("source_rank") % len(weights)).cast("int"))


def named_weights(weights: Mapping[str, float], default: float = 0) -> Column:
    """Look up each source's weight by name, using ``default`` for unlisted sources."""
    return coalesce(
        *(when(col("source") == name, weight) for name, weight in weights.items()),
        lit(default),
    )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` for each row.

    Sizes are word counts. ``budget`` times the total word count is allocated across sources in proportion to
    ``weight``, an expression over ``source``, ``source_rank`` and ``source_size``. Targets are capped at
    ``max_repeats`` times the source size, and the excess is redistributed by weight. Null is treated as a regular
    source. Sources without a positive weight and documents with no words are never sampled. Duplicate rows are
    sampled as separate documents.
    """
    return _sample_documents(docs, weight, budget, max_repeats, seed).drop("content")


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs``, with all columns, replicated by their copy counts from :func:`plan_mix`.

    Rows with the same ID, source and text are treated as one document, and their copy counts are summed.
    """
    plan = _sample_documents(docs, weight, budget, max_repeats, seed).groupBy(
        "doc_id", "content"
    )
    plan = plan.agg(F.sum("copies").alias("copies"), count("*") > 1).filter(
        "copies > 0"
    )
    id_col, hash_col, copies_col, is_dup_col = (
        f"{name}_{uuid4().hex}" for name in ("id", "content", "copies", "repeated")
    )
    selected = materialize(plan.toDF(id_col, hash_col, copies_col, is_dup_col))
    join_cond = (col("doc_id") == col(id_col)) & (_content_hash() == col(hash_col))
    sampled = docs.join(selected.filter(~col(is_dup_col)), join_cond)
    if not selected.filter(is_dup_col).isEmpty():
        sampled = sampled.union(
            docs.join(selected.filter(is_dup_col), join_cond).dropDuplicates(
                [id_col, hash_col]
            )
        )
    return sampled.withColumn(copies_col, explode(sequence(lit(1), copies_col))).drop(
        *selected.columns
    )


def _content_hash() -> Column:
    """Hash the source and text to distinguish documents that share an ID."""
    return xxhash64(col("source").cast("string"), sanitize_text())


def _sample_documents(
    docs: DataFrame, weight: Column, budget: float, max_repeats: int, seed: int
) -> DataFrame:
    source = col("source").cast("string")
    doc_sizes = materialize(
        select_texts_with_id(docs, source, _content_hash().alias("content")).select(
            "doc_id",
            "content",
            "source",
            concat_ws(":", isnull("source").cast("int"), "source").alias("source_key"),
            regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("size"),
        )
    )
    targets = _allocate_source_targets(
        _assign_source_weights(doc_sizes, weight), budget, max_repeats
    )
    expected = (
        when(col("size") > 0, col("target") / col("source_size"))
        .otherwise(0)
        .cast(_DECIMAL_TYPE)
    )
    tiebreaker = xxhash64(lit(seed), "doc_id")
    rows = skew_safe_join(doc_sizes, targets, "source_key").withColumns(
        {"expected": expected, "shuffled": tiebreaker}
    )
    cumulative = running(
        rows,
        ["source_key"],
        ["size", "shuffled", "doc_id", "content"],
        so_far=total("expected"),
    )
    offset = (pmod(xxhash64(lit(seed), "source_key"), lit(10**12)) / 10**12).cast(
        "decimal(12,12)"
    )
    # Only the fractional part of the preceding cumulative sum affects how many integers a document crosses.
    carry = (
        (col("so_far").cast("decimal(36,12)") - col("expected") + offset) % 1
    ).cast(_DECIMAL_TYPE)
    return (
        cumulative.withColumn("copies", floor(carry + col("expected")).cast("long"))
        .select(
            "doc_id", "content", "source", "size", "source_size", "target", "copies"
        )
        .withColumn("taken", col("copies") * col("size"))
    )


def _assign_source_weights(doc_sizes: DataFrame, weight: Column) -> DataFrame:
    sources = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    ranked = running(sources, [], ["source_key"], source_rank=total(lit(1)).before())
    clamped_weight = greatest(weight, lit(0)).cast(_DECIMAL_TYPE)
    return materialize(
        ranked.select("source_key", "source_size", clamped_weight.alias("weight"))
    )


def _allocate_source_targets(
    sources: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Allocate targets by non-iterative water-filling. Sources with the lowest size-to-weight ratio are capped first.

    For any assumed number of capped sources, the remaining words per unit of remaining weight never exceed the true
    water level, and they equal it for the correct number. The level is therefore the maximum of these ratios.
    """
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    active_sources = sources.filter("weight > 0").withColumn(
        "room", col("source_size") / col("weight").cast("double")
    )
    cumulative = running(
        active_sources,
        [],
        ["room", "source_key"],
        full=total("source_size").before(),
        spent=total("weight").before(),
    )
    remaining_words = lit(float(budget) * (total_words or 0)) - max_repeats * col(
        "full"
    )
    remaining_weight = lit(total_weight).cast("decimal(36,12)") - col("spent").cast(
        "decimal(36,12)"
    )
    water_level = (
        cumulative.agg(
            F.max(remaining_words / remaining_weight.cast("double"))
        ).first()[0]
        or 0.0
    )
    target = least(
        col("source_size") * float(max_repeats),
        col("weight").cast("double") * water_level,
    )
    return sources.select("source_key", "source_size", target.alias("target"))
