"""Small test corpora and Python reference implementations of the operators. All text is synthetic."""

import itertools
import os
import random
from collections.abc import Callable, Sequence
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from foreglass.llm.vocabulary import DEFAULT_TOKENIZER
from foreglass.runtime import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka lo mi ra tu ne si po da fe gu ha".split(),
    "bb": "schö ber wit zug äch vyx qui jör bri zwe öck wer".split(),
}
# Names that collide with output or intermediate columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = [
    "Key",
    "item",
    "salt",
    "positions",
    "host",
    "row",
    "input_0",
    "SCORE",
    "a.b",
    "c`d",
]


def generate_text(seed: int, n_words: int = 80, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng.randrange(10**9), 1, "bb")
    return " ".join(words)


def documents(spark, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return create_local_df(
        spark,
        [(*(*row, None, None)[:4], row[1] and len(row[1]) or 0) for row in rows],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def connected_components(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the smallest node in its connected component by checking all pairs."""
    labels = list(range(n_nodes))
    for i, j in itertools.combinations(range(n_nodes), 2):
        if labels[i] != labels[j] and has_edge(i, j):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def run_corpus_sql(sql: str, **tables: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(sql))
