"""Build small test corpora. All texts, labels and insults are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

WORDS = [
    a + b + c
    for a in "bdfgklmnprst"
    for b in "aeiou"
    for c in ("n", "la", "mo", "st", "ré")
]
INSULTS = ["numbskull", "dolt", "oaf", "buffoon"]


def random_words(seed: int, length: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=length)


def text(seed: int, length: int = 100) -> str:
    return " ".join(random_words(seed, length))


def replace_words(words: list[str], indices, tag: object = "") -> str:
    """Join ``words`` into a text, replacing those at ``indices`` with new tokens."""
    return " ".join(
        f"new{tag}x{i}" if i in indices else word for i, word in enumerate(words)
    )


def toxic_text(seed: int, length: int = 100) -> str:
    """Generate text in which every 25th word is an insult."""
    words = random_words(seed, length)
    words[3::25] = random.Random(seed).choices(INSULTS, k=len(words[3::25]))
    return " ".join(words)


def write_corpus(data_dir: Path, **tables: dict[str, list]) -> str:
    """Write each table, given as a dict of columns, to a Parquet file in ``data_dir``."""
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
