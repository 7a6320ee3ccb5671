"""Small synthetic corpora and tokenizer paths for tests."""

import re
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from cartcast.llm.tokens import tokenizer_path
from cartcast.sources.tables import create_local_df

WORD_TOKENIZER = tokenizer_path("word_bpe_49k.json")
BYTE_TOKENIZER = tokenizer_path("byte_bpe_50k.json")

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = "kept score row tie salt digest row_id row_hash print root start ids length spans a.b".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = Random(seed)
    syllables = "ba de ki lo mu ra sen tor vi wel na pes".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 11]) for start in range(0, num_words, 11)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "One"),
    (5, "two WORDS"),
    (6, generate_text(6, 120)),
    (6, generate_text(6, 120)),
    (6, generate_text(7, 90)),
    (None, generate_text(8, 80)),
    (None, generate_text(9, 70)),
    (0, generate_text(9, 70)),
    (-5, generate_text(9, 70)),
    (2**62, generate_text(10, 30_000)),
    (
        11,
        "ΟΔΟΣ İstanbul e\N{COMBINING ACUTE ACCENT} 漢字 🙂\xa0x\x1cy\x85z\x00 it's <|endoftext|>12",
    ),
    (12, "x" * 20_000),
    (13, "again " * 300),
    (14, "a line\n\na line\na line \n \n \n# $5 <b> a line"),
    (15, generate_text(15, 900)),
    (16, generate_text(15, 900) + " extra"),
    (17, generate_text(15, 900).upper()),
]


def documents(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text) rows, plus the conflicting columns."""
    extra_ddl = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    padded_rows = [(*row, *CONFLICTING_COLUMNS) for row in rows]
    return create_local_df(
        spark, padded_rows, f"doc_id long, text string, {extra_ddl}"
    ).coalesce(3)


def write_corpus(folder: Path, rows, labels=()) -> str:
    """Write the ``documents`` and ``labels`` tables to a folder and return its path."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array(
            [[None, "aa", "bb"][n % 3] for n in range(len(rows))], pa.string()
        ),
        "n_chars": pa.array(
            [len(text) if text else None for _, text in rows], pa.int64()
        ),
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    pq.write_table(pa.table(columns), folder / "documents.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    records = [dict(zip(schema.names, label)) for label in labels]
    pq.write_table(pa.Table.from_pylist(records, schema), folder / "labels.parquet")
    return str(folder)


def read_rows(folder: str, *columns: str, table: str = "documents") -> list[tuple]:
    """Read columns of a table as tuples, defaulting to the documents' ``doc_id`` and ``text``."""
    arrow_table = pq.read_table(
        f"{folder}/{table}.parquet", columns=[*columns] or ["doc_id", "text"]
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls last, matching :func:`tests.compare.rows`."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_corpus_sql(sql: str, folder: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{folder}/documents.parquet"))
        return sort_rows(connection.sql(sql).fetchall())
