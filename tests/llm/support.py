"""Sample documents and test helpers for the corpus operators."""

import random
import re
import string

import duckdb
import numpy as np

from chargeatlas.sources.tables import table_path
from chargeatlas.statements import load_statement
from tests.support import assert_rows, make_df

# Column names used internally by the operators that could collide with input columns.
CONFLICTING_COLUMNS = (
    "score",
    "label",
    "words",
    "document",
    "doc",
    "row",
    "group",
    "fingerprint",
    "start",
    "kind",
    "spans",
    "features",
    "block",
    "found",
    "n_words",
    "token_ids",
    "log_ratio",
)

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed, num_words=60, vocabulary=500):
    """Generate deterministic synthetic text with ``num_words`` words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(num_words))


def toxic_text(seed):
    """Generate synthetic text with nonsense words as placeholders for toxic terms."""
    rng = random.Random(seed)
    words = prose(seed).split()
    for _ in range(3):
        words.insert(
            rng.randrange(len(words)), rng.choice(["grumbug", "snarfle", "snarfing"])
        )
    return " ".join(words)


# Every fourth row is toxic.
TRAINING_ROWS = [(n, toxic_text(n) if n % 4 == 0 else prose(n)) for n in range(200)]

# Null, empty, blank and very long texts, a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (904, prose("long", 60_000)),
    (905, prose("twice")),
    (905, prose("twice")),
    (906, prose("one")),
    (906, prose("other")),
    (None, prose("nameless")),
    (None, None),
    (907, "Ünïcode İK \u00a0 東京 \U0001f50c\x00 tab\tand\r\nbreak"),
]


def documents(spark, rows):
    """Build a multi-partition DataFrame of (doc_id, text) rows plus ``CONFLICTING_COLUMNS``."""
    schema = "doc_id long, text string, " + ", ".join(
        f"`{name}` string" for name in CONFLICTING_COLUMNS
    )
    return make_df(
        spark, schema, [(*row, *CONFLICTING_COLUMNS) for row in rows]
    ).repartition(3)


def assert_documents_retained(result, expected_rows):
    """Assert that the result has exactly the expected documents, with all columns preserved."""
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_rows(result, [(*row, *CONFLICTING_COLUMNS) for row in expected_rows])


def ascii_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_TO_LOWER)
    )


def assert_matches_sql(result, statement_name, data_dir):
    """Assert that the result's leading columns match the named SQL query in schema and values."""
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(table_path(data_dir, table)).create_view(table)
        expected = conn.sql(load_statement(statement_name)).to_arrow_table()
    actual = result.select(result.columns[: expected.num_columns]).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(result.sparkSession.createDataFrame(actual), expected.to_pylist())


def area_under_roc(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
