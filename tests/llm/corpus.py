"""Test document generators and helpers. All texts are synthetic."""

from __future__ import annotations

import random
import tracemalloc
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    dict(
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
        n_chars=pa.int64(),
    )
)

# Names that collide with the operators' intermediate and output columns.
COLLIDING_COLUMNS = (
    "_work",
    "KEY",
    "row",
    "document",
    "score",
    "node",
    "piece",
    "size",
    "lines",
    "rejected",
    "a.b",
)

# Alphabets for three synthetic languages.
A_TO_M = "abcdefghijklm"
N_TO_Z = "nopqrstuvwxyz"
GREEK = "αβγδεζηθικλμν"


def make_random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghilmnoprstu"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def make_language_text(seed: int, num_words: int, alphabet: str) -> str:
    """Generate text by sampling from a fixed 300-word vocabulary built from the given alphabet."""
    return " ".join(
        random.Random(seed).choices(
            make_random_text(0, 300, alphabet).split(), k=num_words
        )
    )


def make_near_duplicates(seed: int, count: int, alphabet: str = A_TO_M) -> list[str]:
    """Generate an article and near-duplicates that differ by trailing newlines, a date line, or one or two words."""
    rng = random.Random(seed)
    article = [make_language_text(1000 * seed + n, 40 + n, alphabet) for n in range(10)]
    texts = ["\n".join(article)]
    for i in range(1, count):
        lines = [line.split() for line in article]
        words = rng.choice(lines)
        offset = rng.randrange(40)
        words[offset : offset + rng.randrange(2)] = make_random_text(
            i, rng.randrange(3), alphabet
        ).split()
        suffix = ("\n" * i, f"\nUpdated {i} March", "")[i % 3]
        texts.append("\n".join(map(" ".join, lines)) + suffix)
    return texts


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples starting with ``doc_id, text``, and append ``COLLIDING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows],
        DOCUMENT_SCHEMA,
    )
    for name in COLLIDING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with null, empty, blank, unusual and very long text, a duplicate row, a duplicate id and a null id."""
    texts = [
        None,
        "",
        " \n\t\r\n",
        "1234 !?",
        "Ünï 文字 \U0001f600\0 x",
        make_random_text(9001, 60_000),
        make_random_text(9002, 30),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], make_random_text(9003, 30)),
        (None, make_random_text(9004, 30)),
    ]


def groups(items: Sequence, is_linked: Callable) -> list[int]:
    """Label each item with the lowest index in its connected component, using brute-force pairwise comparison."""
    labels = list(range(len(items)))
    for a, b in combinations(range(len(items)), 2):
        if labels[a] != labels[b] and is_linked(items[a], items[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def get_group_min_ids(
    ids: Sequence[int | None], labels: Sequence[int]
) -> list[int | None]:
    """Return the minimum non-null id in each row's group."""
    min_ids = dict(
        sorted(
            (
                (label, row_id)
                for label, row_id in zip(labels, ids, strict=True)
                if row_id is not None
            ),
            reverse=True,
        )
    )
    return [min_ids.get(label) for label in labels]


def measure_peak_memory(func) -> int:
    """Return the peak memory in bytes allocated by Python and NumPy while running ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
