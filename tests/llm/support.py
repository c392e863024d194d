"""Helpers for building small synthetic corpora and comparing results with reference SQL."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart import llm
from tests.support import sort_nulls_last, physical_plan, collect_rows

DOCS_SCHEMA = "doc_id bigint, text string"
PAGES_SCHEMA = "page_id bigint, url string, html string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SCHEMAS = {
    "documents": f"{DOCS_SCHEMA}, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": PAGES_SCHEMA,
    "conversations": TURNS_SCHEMA,
}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    """row words score kept slot shard identity repeat fingerprint findings earlier size
    n_words spans copies rate number tilt host place template hash payload digest _salt
    a.b""".split()
)


def make_random_text(seed: int, num_words: int = 80) -> str:
    """Generate text from random syllables, so that different seeds share no passages."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "pe", "du"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def make_edge_case_corpus() -> dict[str, list[tuple]]:
    """Build a corpus with nulls, empty and long texts, duplicates, and non-ASCII characters."""
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "One",
        "a b a b a b a b",
        "same line\nsame line\n \n \nsame line\r\n# * $ % & | < > !",
        "ÉCOLE école İstanbul \N{KELVIN SIGN} no\N{NO-BREAK SPACE}break 😀 next\x85line nul\0byte",
        "CC-BY cc by by CC_BY. All Rights\nReserved; general PUBLIC license cc",
        make_random_text(1),
        make_random_text(1),
        make_random_text(1).upper(),
        make_random_text(2, 400),
        make_random_text(2, 400) + " more",
        f"{make_random_text(3)} {make_random_text(100, 12)}, {make_random_text(4)}. Short Item!",
        make_random_text(5, 30_000)
        + " all rights reserved "
        + make_random_text(100, 10),
        *(make_random_text(seed, 60 + seed) for seed in range(10, 40)),
    ]
    sources = ["b", "a", None, "Z", "é", "a"]
    languages = ["en", "fr", None]
    long_html = f"<html lang='en'><p>{make_random_text(6, 300)}</p>"
    htmls = [
        None,
        "",
        "tiny",
        "tiny",
        long_html,
        long_html,
        long_html,
        "é" * 500,
        "é" * 500,
        "x" * 999,
        "x" * 999,
    ]
    return {
        "documents": [
            (i - 3, text, languages[i % 3], sources[i % 6], len(text or "") or None)
            for i, text in enumerate(texts)
        ],
        "labels": [
            (5, 1, 0),
            (8, 1, None),
            (9, None, 0),
            (1, 0, 0),
            (999, 1, 0),
            (20, 1, 1),
        ],
        "benchmark": [
            (10, make_random_text(100, 12)),
            (9, make_random_text(100, 10)),
            (2, "short item"),
            (3, None),
            (4, "?"),
        ],
        "pages": [
            (i, None if i % 4 == 0 else f"https://h{i % 3}.example.org/\r\n", html)
            for i, html in enumerate(htmls)
        ],
        "conversations": [
            (1, 0, "user", "hi"),
            (1, 0, "user", "hi"),
            (1, None, None, None),
        ],
    }


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables to `folder` as Parquet. Omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.toArrow().to_pylist()}


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_preserves_conflicting_columns(
    df: DataFrame, *overwritten_columns: str
) -> None:
    table = df.toArrow()
    assert len(set(table.column_names)) == table.num_columns
    for name in set(CONFLICTING_COLUMNS) - set(overwritten_columns):
        assert set(table[name].to_pylist()) == {"mine"}


def assert_matches_sql(
    df: DataFrame, name: str, data_dir: str, **views: pa.Table
) -> None:
    """Assert that the leading columns of `df` match the schema and rows of `<name>.sql`."""
    sql = Path(llm.__file__).with_name(f"{name}.sql").read_text("utf-8")
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        for view, table in views.items():
            conn.register(view, table)
        result = conn.execute(sql)
        expected_types = {
            column: str(dtype).lower() for column, dtype, *_ in result.description
        }
        expected_rows = sort_nulls_last(result.fetchall())
    assert df.dtypes[: len(expected_types)] == [
        (column, dtype.replace("varchar", "string"))
        for column, dtype in expected_types.items()
    ]
    assert collect_rows(df, *expected_types) == [
        tuple(pytest.approx(x, rel=1e-10) if isinstance(x, float) else x for x in row)
        for row in expected_rows
    ]


def assert_runs_in_the_jvm(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", physical_plan(df))
