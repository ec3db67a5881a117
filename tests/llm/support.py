"""Test helpers and small corpora for the text operators. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names the operators use internally, plus one that requires quoting.
COLLIDING_COLUMNS = (
    "row bucket hash piece pieces copies tie payload data start spans words line numbers "
    "doc_key text_key guess block others total _salt a.b"
).split()

SYLLABLES = {
    "xa": ["ba", "ko", "mi", "tu", "len", "dar", "o", "pi", "sun", "ve"],
    "xb": ["schü", "rz", "gäh", "ßt", "wich", "ei", "zw", "öff", "ch", "ung"],
    "xc": ["да", "ше", "ль", "кий", "ро", "жи", "на", "ет", "ю", "мо"],
}


def generate_text(seed: int, num_words: int, lang: str = "xa") -> str:
    """Generate sentences in a synthetic language whose most frequent words are short."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(
        word.title() + "." if rng.random() < 0.08 else word for word in words
    )


def make_doc(doc_id: int | None, text: str | None, **overrides) -> dict:
    """Build a row of the ``documents`` table, with optional column overrides."""
    row = {
        "doc_id": doc_id,
        "text": text,
        "lang": "xa",
        "source": f"s{(doc_id or 0) % 7}",
    }
    return row | {"n_chars": None if text is None else len(text)} | overrides


def make_numbered_docs(texts: Iterable[str | None], first_id: int = 0) -> list[dict]:
    """Build document rows with sequential IDs starting at ``first_id``."""
    return [make_doc(doc_id, text) for doc_id, text in enumerate(texts, start=first_id)]


def make_edge_case_docs() -> list[dict]:
    """Build edge cases: nulls in each column, blank and very long texts, duplicate IDs and rows."""
    return [
        make_doc(9001, None),
        make_doc(9002, ""),
        make_doc(9003, " \t\n\x0b\x0c\r\n"),
        make_doc(9004, "12 + 34 = 46"),
        make_doc(
            9005, "Ünï çödé\u00a0😀 漢字\x00 end\x1c\u2028", lang=None, source=None
        ),
        make_doc(9006, generate_text(9006, 45_000)),
        make_doc(9007, generate_text(9007, 70)),
        make_doc(9007, generate_text(9007, 70)),
        make_doc(9007, generate_text(9008, 70)),
        make_doc(None, generate_text(9009, 70)),
        make_doc(None, generate_text(9010, 70)),
        make_doc(None, None, lang=None, source=None),
        make_doc(-5, generate_text(9010, 70), n_chars=None),
    ]


def create_documents_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Create a multi-partition documents DataFrame from ``rows``."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), DOCUMENTS_SCHEMA)
    ).repartition(3)


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``COLLIDING_COLUMNS`` and ``extra_columns``, each set to the sentinel value 'mine'."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in (*COLLIDING_COLUMNS, *extra_columns))
    )


def assert_colliding_columns_preserved(rows: Iterable[dict]) -> None:
    """Assert that the caller's ``COLLIDING_COLUMNS`` pass through unchanged."""
    assert {row[name] for row in rows for name in COLLIDING_COLUMNS} == {"mine"}


def only(rows: Iterable[dict], *columns: str) -> list[dict]:
    """Select the given columns from each row."""
    return [{name: row[name] for name in columns} for row in rows]


def read_table_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql_on_documents(query: str, rows: Sequence[dict]) -> list[dict]:
    """Run a DuckDB query with ``rows`` registered as the ``documents`` table."""
    with duckdb.connect() as connection:
        connection.register(
            "documents", pa.Table.from_pylist(list(rows), DOCUMENTS_SCHEMA)
        )
        return connection.sql(query).to_arrow_table().to_pylist()


def connected_component_labels(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
