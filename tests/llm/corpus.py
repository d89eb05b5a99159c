"""Helpers for generating small synthetic corpora in invented languages."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "north": "ka ku ri ro ta to mi na en sk".split(),
    "south": "la le li lo ba be vé na en qu".split(),
    "east": "да до ры ни ше жу ка ло".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row id size source_size node digest uses lot rank block slot found latent number key group
    text_hash doc span place kind first count hash weight total _group _salt _position
""".split()


def generate_text(rng: random.Random, num_words: int, lang: str = "north") -> str:
    """Generate a text of ``num_words`` random words in the given language."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1, "south")
    return " ".join(words)


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = (
        dict(zip(DOCUMENT_SCHEMA.names, row), n_chars=len(row[1] or "")) for row in rows
    )
    return pa.Table.from_pylist(list(records), DOCUMENT_SCHEMA)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return spark.createDataFrame(make_document_table(rows)).repartition(3)


def generate_edge_case_rows(rng: random.Random, first_id: int = 9_000) -> list[tuple]:
    """Generate rows with nulls in each field, empty and very long texts, and duplicate IDs and rows."""
    duplicate_text = generate_text(rng, 40)
    texts = [
        None,
        "",
        " \t\n",
        "12 345 !?",
        "one",
        "ÄB ab AB\x0b😀",
        generate_text(rng, 60_000),
    ]
    return [
        *(
            (first_id + offset, text, "north", "odd")
            for offset, text in enumerate(texts)
        ),
        (first_id + 10, duplicate_text, None, None),
        (first_id + 10, duplicate_text, None, None),
        (first_id + 10, generate_text(rng, 40), "north", None),
        (None, generate_text(rng, 30), "north", "odd"),
        (None, None, None, None),
    ]


def add_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add columns whose value is their own name, including one whose name needs quoting."""
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "a.b c", *extra_cols]}
    )


def assert_conflicting_columns_preserved(df: DataFrame, *overwritten_cols: str) -> None:
    """Assert that the conflicting columns, except ``overwritten_cols``, are unchanged."""
    names = [
        name for name in [*CONFLICTING_COLUMNS, "a.b c"] if name not in overwritten_cols
    ]
    assert len(df.columns) == len(set(df.columns))
    assert df.select([f"`{name}`" for name in names]).distinct().collect() == [
        tuple(names)
    ]


def passes_luhn_check(number: str) -> bool:
    """Return whether a digit string has a valid Luhn checksum, as payment card numbers do."""
    digits = [int(digit) for digit in reversed(number)]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node, as a set of nodes."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return components
