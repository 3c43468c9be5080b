"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "vas", "é", "or", "shi", "ne", "ba", "dul"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "A\xa0b c\x85d\x1ce",
    "😀 İK ß\0",
    "\ufeff\n\n",
]


def generate_prose(seed, n_words, syllables=SYLLABLES):
    """Generate ``n_words`` random words, grouped into ten-word sentences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    )


def documents(spark, texts, ids=None, **columns):
    """Create a DataFrame with ``doc_id``, ``text`` and a constant column for each extra keyword argument."""
    table = {
        "doc_id": pa.array(ids or range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = {
        name: pa.array([value] * len(texts), pa.string())
        for name, value in columns.items()
    }
    return spark.createDataFrame(pa.table(table | extra_columns)).coalesce(2)


def collect_sorted(df, key="doc_id"):
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))


def write_data_dir(path, **tables):
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)
