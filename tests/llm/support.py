"""Helpers for building small test corpora. All text is synthetic."""

import random
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rowsieve.llm.corpus import SCHEMAS
from tests.support import make_arrow_table, frame

_WORDS = [
    "".join(syllables)
    for size in (1, 2, 3)
    for syllables in product("an be co di el fu ga ho".split(), repeat=size)
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(3, len(_WORDS) + 3)]


def generate_text(num_words: int, seed: int) -> str:
    """Generate text from Zipf-distributed synthetic words, with a few sentences per line."""
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        length = min(num_words, rng.randint(6, 14))
        sentences.append(
            " ".join(rng.choices(_WORDS, _ZIPF_WEIGHTS, k=length)).capitalize()
            + rng.choice([". ", ". ", ".\n"])
        )
        num_words -= length
    return "".join(sentences).strip()


EDGE_CASE_ROWS = [
    (1, generate_text(80, seed=1), "en", "web", 0),
    (1, generate_text(80, seed=1), "en", "web", 0),
    (1, generate_text(80, seed=2), "en", "web", 0),
    (None, generate_text(80, seed=3), None, None, None),
    (-(2**63), None, "en", "", 0),
    (2**63 - 1, "", "en", "web", 0),
    (5, " \n\t", "en", "web", 0),
    (6, generate_text(60_000, seed=4), "en", "books", 0),
]
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = """
    quality keep n_tokens fingerprint spans secrets row found names node unit size copies copy_no draw votes stays
""".split()


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def documents(spark, texts, **columns):
    """Build a documents DataFrame with IDs starting at 0. Each keyword argument sets a column, one value per text."""
    rows = [
        {"doc_id": i, "text": text, "source": "web"} for i, text in enumerate(texts)
    ]
    rows = [
        row | {name: values[i] for name, values in columns.items()}
        for i, row in enumerate(rows)
    ]
    return frame(spark, rows, SCHEMAS["documents"])


def collect_sorted(df, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: row[key])


def write_corpus(output_dir: Path, **tables) -> str:
    """Write each corpus table as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
