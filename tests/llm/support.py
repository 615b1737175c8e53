"""Helpers for building small test corpora. All text, including malformed text, is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.definitions import sql_definition

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})

# Names that collide with the operators' own columns, and some that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "group",
        "doc",
        "record",
        "Shard",
        "slot",
        "key",
        "n",
        "x",
        "origin",
        "identity",
    ),
    *(
        "fingerprint",
        "kept",
        "score",
        "n_tokens",
        "cluster",
        "start",
        "found",
        "file",
        "a.b",
    ),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two Words",
    "  Leading and  trailing \n\n space  ",
    "It's I'LL we've, isn't. 3,141.59 1st a.b,c... 'd 's",
    "\N{GREEK CAPITAL LETTER OMICRON}\N{GREEK CAPITAL LETTER SIGMA} İstanbul ÉCOLE Straße ǅ",
    "é a.́ 가 ́x",
    "no  break     wide　\n\u0085 \x1c\x1d sep  ᠎ ​ end",
    "数据 処理 \N{PILL}\N{PILL} \U0010ffff \x00 nul\x00",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>. </w> x</w>",
    "a" * 301 + " " + "!" * 77 + "\n" * 9 + "ab" * 150,
    "same line\nsame line\n \n \nsame line\r\nother # * $ % & | < >",
    "a b c d e f g h x a b c d e f g h",
    "w " * 9,
]

_SYLLABLES = (
    "an be ci do er fu ga he in jo ka le mi no or pa qu ra st ti un ve wo".split()
)


def prose(seed: int, n_words: int = 200) -> str:
    """Generate synthetic sentences and paragraphs deterministically from a seed."""
    rng, sentences = random.Random(seed), []
    while n_words > 0:
        length = min(n_words, rng.randint(6, 18))
        words = (
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(length)
        )
        sentences.append(" ".join(words).capitalize() + "." + rng.choice("  \n"))
        n_words -= length
    return "".join(sentences).strip()


def junk(seed: int, n_words: int = 200) -> str:
    """Generate low-quality text by corrupting prose in one of four ways, chosen by the seed."""
    text = prose(seed, n_words)
    return [
        text.replace(" ", "$$$ "),
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        " ".join(text.split()[:1] * n_words),
    ][seed % 4]


def make_document_rows(texts) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, "lang": "en", "source": f"s{doc_id % 2}"}
        for doc_id, text in enumerate(texts)
    ]


def make_edge_case_documents() -> list[dict]:
    """Build documents with edge-case and very long text, duplicate rows and IDs, and nulls."""
    rows = make_document_rows([*EDGE_CASE_TEXTS, prose(1, 30_000), prose(2), prose(2)])
    return [
        *rows,
        rows[-1],
        rows[-1] | {"text": prose(3)},
        {"doc_id": None, "text": prose(4), "lang": None, "source": None},
        {"doc_id": -(2**63), "text": prose(5), "lang": "", "source": None},
        dict.fromkeys(DOCUMENT_SCHEMA.names),
    ]


def _with_conflicting_columns(rows: list[dict]) -> pa.Table:
    table = pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.repeat(name, len(rows)))
    return table


def make_documents_df(
    spark: SparkSession, rows: list[dict], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame that includes every column in `CONFLICTING_COLUMN_NAMES`."""
    return spark.createDataFrame(_with_conflicting_columns(rows)).repartition(
        n_partitions
    )


def write_corpus(output_dir: Path, rows: list[dict], labels=(), embeddings=()) -> str:
    vector_schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    )
    tables = {
        "documents": _with_conflicting_columns(rows),
        "labels": pa.Table.from_pylist(list(labels), LABEL_SCHEMA),
        "embeddings": pa.Table.from_pylist(list(embeddings), vector_schema),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def read_rows(corpus_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{table}.parquet").to_pylist()


def run_reference_sql(query, corpus_dir: str) -> list[dict]:
    """Run a query's reference SQL definition in DuckDB."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql_definition(query)).to_arrow_table().to_pylist()
