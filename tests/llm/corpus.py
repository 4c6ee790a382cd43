"""A small test corpus focused on edge cases. All text is synthetic."""

import random
import re

import duckdb
import pyarrow as pa

from hullmark.sources.tables import table_path
from tests.helpers import assert_same_rows, collect_rows

# Extra columns whose names collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "row",
    "row_key",
    "row_id",
    "key",
    "size",
    "shard",
    "kept",
    "copies",
    "host",
    "length",
    "a.`b`",
)
COLUMNS = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words):
    rng = random.Random(seed)
    syllables = ["th", "an", "er", "ou", "Ing", "é", "ß", "re", "on", "st"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in words
    ).strip()


def _build_edge_case_rows():
    article = generate_text("article", 900)
    book = generate_text("book", 70_000)
    texts = [
        *(None, None, "", " ", " \t\r\n", "one", "One two", "one\ttwo", "x" * 30_000),
        *(
            article,
            article,
            article.replace(" ", " \t"),
            f" {article}",
            article.upper(),
            f"{article} more",
        ),
        *(
            book,
            book,
            generate_text("chorus", 12) * 9,
            "## | <> $$ " + generate_text("junk", 20),
        ),
        "a\N{NO-BREAK SPACE}b\x85c\x1cd\N{LINE SEPARATOR}e 😀 漢字 İ K \0 it's  <|endoftext|>\x0b\x0c end \n",
        *(generate_text(seed, 10 + seed * 7 % 190) for seed in range(90)),
    ]
    sources = ["hot", "hot", "b", "Z", "é", None, ""]
    rows = [(i * 3 - 20, text, sources[i % 7]) for i, text in enumerate(texts)]
    duplicate_row = (500, generate_text("repeated", 60), "b")
    null_id_row = (None, generate_text("nameless", 60), "Z")
    return [
        *rows,
        *[duplicate_row] * 5,
        (500, generate_text("namesake", 60), "b"),
        null_id_row,
        null_id_row,
        (None, article, None),
    ]


EDGE_CASE_ROWS = _build_edge_case_rows()


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame from (doc_id, text, source) tuples, adding ``CLASHING_COLUMNS``."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(COLUMNS.items())
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in CLASHING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        3, "source", "doc_id"
    )


def collect_document_rows(docs_df):
    """Collect (doc_id, text, source) tuples, asserting that all input columns were preserved."""
    rows = collect_rows(docs_df)
    assert docs_df.columns == [*COLUMNS, *CLASHING_COLUMNS]
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
    return [tuple(row[name] for name in COLUMNS) for row in rows]


def min_non_null_id(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def assert_equals_sql(result_df, sql, data_dir, table="documents"):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, table)).create_view(table)
        assert_same_rows(
            collect_rows(result_df), connection.sql(sql).to_arrow_table().to_pylist()
        )
