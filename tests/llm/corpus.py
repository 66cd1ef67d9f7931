"""Helpers for building small test corpora. All texts are synthetic."""

import re
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tonnecast.llm.tables import SCHEMAS
from tonnecast.session import create_local_dataframe

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "row document hash position dropped n_lines code tokens lot epoch failures spans ids block tie copy".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def generate_text(seed: int, n_words: int = 60) -> str:
    rng = Random(seed)
    syllables = "ka ri to men sa lu é vor ni pe".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with nulls, duplicates, boundary ids, unusual whitespace and one very long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f "),
        (4, "One"),
        (
            5,
            "ÉCOLE École 😀 e\u0301 \u0301 no\u00a0break\u2003wide nul\0inside it's <|endoftext|> 1234\x85end\r\n",
        ),
        (6, generate_text(6)),
        (6, generate_text(6)),
        (6, generate_text(7)),
        (None, generate_text(8)),
        (None, None),
        (0, generate_text(9)),
        (2**63 - 1, generate_text(10)),
        (-(2**63), generate_text(11)),
        (7, "\n".join(generate_text(1000 + line, 6) for line in range(10_000))),
    ]


def create_documents_df(spark, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, source]) rows, with extra columns to test name collisions."""
    full_rows = [
        (doc_id, text, None, *(source or [None]), len(text) if text else None)
        for doc_id, text, *source in rows
    ]
    df = create_local_dataframe(spark, full_rows, SCHEMAS["documents"])
    return df.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "N_Words", "a.b"]),
    )


def write_corpus(spark, output_dir: Path, **tables) -> str:
    for name, ddl in SCHEMAS.items():
        arrow_schema = create_local_dataframe(spark, [], ddl).toArrow().schema
        records = [dict(zip(arrow_schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
