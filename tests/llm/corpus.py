"""Small test corpora and reference implementations of the shared text rules."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import make_dataframe, physical_plan

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc row kept size count copies print host pool ids words n_words _range _slice".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghé", k=4)) for _ in range(n_words))


# Synthetic edge cases.
EDGE_CASE_ROWS = [
    (900, None, "a"),
    (901, "", None),
    (902, " \t\r\n\x0b\x0c ", "a"),
    (903, "no\u00a0break\u2003wide \x00 😀 İß 漢字。\x85 <|endoftext|>'s", ""),
    (904, generate_text(904, 30_000), "b"),
    *[(905, generate_text(905, 30), "b")] * 3,
    (906, generate_text(906, 25), "a"),
    (906, generate_text(907, 35), "a"),
    (None, generate_text(908, 20), None),
    (None, None, None),
    (-(2**63), generate_text(909, 12), "é"),
    (2**63 - 1, "one", "Z"),
]


def make_documents(rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    extra_columns = {name: lit(name) for name in (*CONFLICTING_COLUMNS, "a.b")}
    return make_dataframe(schema, rows).repartition(3).withColumns(extra_columns)


def read_export_rows(export_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of an export table as row tuples."""
    table = pq.read_table(f"{export_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_reference_sql(export_dir: str, query: str) -> pa.Table:
    """Run a reference query in DuckDB against an export's documents table."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{export_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(query).to_arrow_table()


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", physical_plan(df))
    return [
        set(re.findall(r"(?:_extract_)?(\w+)#", columns)) for columns in exchange_inputs
    ]


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def id_order(doc_id: int | None) -> tuple:
    """Return a sort key that orders IDs ascending, with nulls last."""
    return doc_id is None, doc_id or 0


def load_reference_tokenizer() -> Tokenizer:
    """Load the default tokenizer directly with the ``tokenizers`` library."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
