"""Synthetic texts and small corpora for tests."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ko ta ti tu na ni mo ru shi".split(),
    "lo": "lor em ip sum dol or am et el ad is qu".split(),
    "ру": "да не по ст ра ко ли мы вы же то ны".split(),
}


def prose(seed: int, words: int = 60, language: str = "lo") -> str:
    """Generate sentences in a synthetic language."""
    rng = random.Random(seed)
    generated_words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(generated_words))


def junk(seed: int, words: int = 60) -> str:
    """Generate low-quality text by appending symbols to every word."""
    rng = random.Random(seed)
    return " ".join(
        word + rng.choice(["###", "$$$", " |"]) for word in prose(seed, words).split()
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    """Replace the word at each given position with ``prefix`` followed by the position."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


LONG_TEXT = prose(0, 60_000)

# Synthetic texts covering nulls, whitespace, repetition, Unicode, special tokens and extreme lengths.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "one two  three",
    "12 345 ?!",
    "a b c d e " * 7,
    "same line\nsame line\n\n \nsame line\r\nother <b>#1</b> & 5% | $2 *",
    "Ünï cödé İß ΣΟΦΟΣ é 漢字かな 🙂🙂 \u0085\x1c\x00 end",
    "it's  they'll 'em I'M <|endoftext|> x\n\n<|endoftext|>\n\ny<|startoftext|>",
    "w" * 20_000,
    LONG_TEXT,
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def write_corpus(output_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def awkward_corpus(output_dir: Path) -> str:
    """Write a corpus of edge-case, clean, low-quality and duplicate texts, with nulls in all but document and page IDs."""
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(1, 41)),
        *map(junk, range(41, 57)),
        prose(1),
        replace_words(prose(2), [0]),
    ]
    sources = ["web", "web", "books", None, "Zines"]
    return write_corpus(
        output_dir,
        documents=[
            (7 * n - 20, text, "lo" if n % 5 else None, sources[n % 5], None)
            for n, text in enumerate(texts)
        ],
        labels=[
            (7 * n - 20, int("|" not in (text or "|")) if n % 9 else None, None)
            for n, text in enumerate(texts)
        ],
        benchmark=[
            (1, prose(3, 20)),
            (1, prose(3, 20)),
            (None, prose(4, 12)),
            (3, None),
            (4, ""),
            (5, "one"),
        ],
        pages=[
            (50 - n, None if n % 3 else f"http://example.org/{n}", text)
            for n, text in enumerate(2 * EDGE_CASE_TEXTS)
        ],
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with edge-case texts, nulls in every standard column, and duplicate rows and IDs.

    Extra columns are named to collide with the operators' intermediate columns.
    """
    rows = [
        (n, text, ["lo", None][n % 2], ["a", "b", None][n % 3], None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (doc_id, prose(seed), "lo", "a", 1)
        for doc_id, seed in [(20, 1), (20, 1), (20, 2), (None, 3)]
    ]
    rows.append(5 * [None])
    extra_columns = "row key words pieces size draw pattern block rank partition part label payload digest results results_ a.b"
    return make_df(spark, SCHEMAS["documents"], rows).select(
        "*", *(lit(name).alias(name) for name in extra_columns.split())
    )
