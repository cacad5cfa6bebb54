"""Column expressions and row filters shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    some,
    translate,
    when,
)

from ovenbird.sources.scratch import materialize


def sanitize_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_texts_with_id(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, sanitised ``text`` and ``extra_columns`` from rows with a non-null ``doc_id``."""
    return docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_columns
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # ``lower`` is many times faster than ``translate``, and equivalent for ASCII-only text.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def filter_kept_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Filter ``docs`` to ids marked ``kept``, preserving all columns and deduplicating on ``doc_id`` and ``text``.

    ``decisions_df`` has one row per row of ``docs`` with a non-null id. Only dropped or duplicated ids are joined to
    the documents, so the joins do not shuffle text as long as that list is small enough for Spark to broadcast.
    """
    id_stats_df = decisions_df.groupBy("doc_id").agg(
        some("kept").alias("kept"), count("*").alias("rows")
    )
    flagged_df = materialize(
        id_stats_df.filter("NOT kept OR rows > 1").select(
            col("doc_id").alias("listed"), "kept"
        )
    )
    join_condition = docs["doc_id"] == flagged_df["listed"]
    unflagged_df = docs.filter(isnotnull("doc_id")).join(
        flagged_df, join_condition, "left_anti"
    )
    if flagged_df.filter("kept").isEmpty():
        return unflagged_df
    duplicates_df = docs.join(flagged_df.filter("kept"), join_condition, "left_semi")
    return unflagged_df.union(duplicates_df.dropDuplicates(["doc_id", "text"]))
