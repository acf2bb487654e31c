"""Synthetic documents and helpers for testing the corpus operators."""

import random

import pyarrow.parquet as pq

from tests.support import make_df, write_parquet
from tillbook.llm.tables import SCHEMAS

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni nu ra ri ru".split(),
    "bo": "bo be bé lo le lé mo me mé so se sé".split(),
    "zy": "зы жи да ду во ве гы ги пу пе фы фа".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """_ends _segments _slice bytes chunks component copies count digest document fingerprint
    first hash ids kept lang_pred leaks length lowered notices position predicted recipe score
    secrets task text_hash words""".split()


def generate_text(seed, num_words, language="ka"):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 14 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def documents(spark, texts):
    """Create a documents DataFrame from texts (numbered from 0) or (doc_id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return make_df(spark, rows, "doc_id bigint, text string")


def collect_column_by_id(df, column):
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[0])]


def read_stored_rows(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def write_corpus(folder, **tables):
    """Write all corpus tables to `folder` and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(f"{folder}/{name}.parquet", tables.get(name, []), schema)
    return str(folder)
