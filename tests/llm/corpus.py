"""Small test corpora. All texts are synthetic, including the deliberately malformed ones."""

from collections.abc import Iterable
from itertools import combinations
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, lit

from tests.helpers import frame

TEXTS_SCHEMA = "doc_id bigint, text string"
SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row row_key given key count found lines dropped n_lines size unit copies spans score owner "
    "fingerprint label keeper host rule cut capture payload _salt odd.name"
).split()


def random_text(rng: Random, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate a text of random words that are unlikely to occur elsewhere."""
    return " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(n_words))


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = random_text(rng, 1)
    return " ".join(words)


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return IDs and texts with nulls, duplicates, ties, special characters and a very long text."""
    rng = Random(7)
    page = random_text(rng, 400)
    footer = "All rights are reserved by NOBODY at all"
    return [
        *((doc_id, f"{random_text(rng, 30)}\n{footer}") for doc_id in range(20, 26)),
        (0, None),
        (1, ""),
        (2, " \t\r\n\x0b\x0c"),
        (3, "\n\n"),
        (4, "one"),
        (5, "ONE"),
        (6, "two words"),
        (7, "1234 5678 !!!"),
        (8, "Ünïcödé İstanbul ß 東京 🙂 é \x00 \x1c \x85   end"),
        (9, page),
        (10, page),
        (10, page),
        (11, replace_random_words(rng, page, 1)),
        (12, f"\t {footer.upper()}\r\n{random_text(rng, 5)}\n{footer}\n"),
        (13, "é" * 19 + "\n" + "ü" * 20),
        (14, "é" * 19 + "\n" + "ü" * 20),
        (15, "ü" * 20 + "\n" + "é" * 19),
        (16, random_text(rng, 40)),
        (16, f"{random_text(rng, 40)}\n{footer}"),
        (
            17,
            "\n".join(f"{random_text(rng, 25)}\n{footer}" for _ in range(7_000))
            + " "
            + page,
        ),
        (18, "x" * 100_000),
        (-(2**63), page),
        (2**63 - 2, "two words"),
        (None, page),
        (None, f"{random_text(rng, 40)}\n{footer}"),
        (None, None),
    ]


def edge_case_tables() -> dict[str, list[tuple]]:
    """Build the rows of every dataset from ``edge_case_texts``."""
    texts = edge_case_texts()
    page_words = dict(texts)[9].split()
    languages = ["en", None, "fr", "en"]
    sources = ["web", None, "books", "Web", "é", "web"]
    urls = [
        None,
        "",
        "no scheme",
        "HTTP://A.Example.NET/en/ x?q#f",
        "http://a.example/\r\nX: 1",
    ]
    return {
        "documents": [
            (doc_id, text, languages[i % 4], sources[i % 6], text and len(text) or None)
            for i, (doc_id, text) in enumerate(texts)
        ],
        "labels": [
            (9, 1, 1),
            (9, 0, 0),
            (10, None, 1),
            (4, 1, None),
            (None, 1, 1),
            (99, 0, 1),
        ]
        + [(doc_id, 1, 0) for doc_id in (0, 1, 16, 17, 20)],
        "benchmark": [
            (2, " ".join(page_words[5:30]).upper()),
            (10, ", ".join(page_words[20:32])),
            (10, ", ".join(page_words[20:32])),
            (11, "Two-words"),
            (12, "東京"),
            (13, None),
            (14, "?!"),
            (None, " ".join(page_words[100:110])),
        ],
        "pages": [
            (page_id, urls[i % 5], html) for i, (page_id, html) in enumerate(texts)
        ],
    }


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each dataset as Parquet with conflicting columns added; return the directory path."""
    for name, rows in tables.items():
        columns = pa.array(rows, pa.struct(SCHEMAS[name])).flatten()
        table = pa.table(columns, names=list(SCHEMAS[name]))
        for column_name in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(
                column_name, pa.array([column_name] * len(rows), pa.string())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_texts_df(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and extra columns with conflicting names."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return (
        frame(spark, TEXTS_SCHEMA, rows)
        .repartition(n_partitions)
        .withColumns(extra_columns)
    )


def brute_force_components(nodes: Iterable, has_edge) -> set[frozenset]:
    """Compute connected components by checking every pair of nodes."""
    component = {node: {node} for node in nodes}
    for a, b in combinations(component, 2):
        if component[a] is not component[b] and has_edge(a, b):
            component[a] |= component[b]
            component.update(dict.fromkeys(component[b], component[a]))
    return set(map(frozenset, component.values()))


def components_from_labels(labels_df: DataFrame) -> set[frozenset]:
    """Collect connected components by grouping ``node`` values by ``label``."""
    grouped_df = labels_df.groupBy("label").agg(collect_list("node"))
    return {frozenset(nodes) for _, nodes in grouped_df.collect()}
