"""Test data, helpers and reference implementations for the corpus operator tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def generate_text(num_words: int, seed: int) -> str:
    """Generate synthetic sentences from random syllables."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa ti vo we zu".split()
    separators = [" "] * 8 + [". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    )


LONG_TEXT = generate_text(60_000, seed=0)

EDGE_CASE_DOCUMENTS = [
    (None, "A row without an id.", "en", "a"),
    (-7, "The Same Text, twice over.", "en", "a"),
    (1, None, None, None),
    (2, "", "en", ""),
    (3, " \t\r\n\x0b\x0c", "en", "a"),
    (4, "the same text, twice OVER.", None, None),
    (5, "A repeated row.", "en", "b"),
    (5, "A repeated row.", "en", "b"),
    (6, "ÉCOLE İstanbul K 漢字 🍕 é\x00 ▁x y <|endoftext|> it's", "fr", "É"),
    (7, "école i̇stanbul k 漢字 🍕 é\x00 ▁x y <|endoftext|> it's", "fr", "🍕"),
    (8, "123 456 !!!", "en", "b"),
    (9, LONG_TEXT, "xx", "b"),
    (10, LONG_TEXT + " All rights reserved", "xx", "a"),
    (2**62, "z" * 100_000, "xx", "￿"),
]

DOCUMENTS_WITH_IDS = [
    (doc_id, text or "")
    for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    if doc_id is not None
]


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, padding short rows with nulls."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type).coalesce(2)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by the first column."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()),
        key=lambda row: row[0],
    )


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating ``None`` as an empty string."""
    return (text or "").encode().lower().decode()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, by merging sets."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
