"""Small test corpora and shared helpers. All text is synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import create_arrow_table, create_df, get_physical_plan

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two  Words\n",
    "no\xa0break\u3000is\x1cno\x85space É İ \x00 🙂",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    "#*$%&|<> " * 30,
    "x" * 70_000,
]

_LOWER_A_TO_Z = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' output and intermediate columns, plus some that need escaping.
_CONFLICTING_COLUMN_NAMES = (
    "counts verdict group fences kind value word n node own size target place position batch count length "
    "_salt _row _own _plan _pieces _counts __size a.b `"
).split()


def split_into_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_A_TO_Z if lower else {})
    )


def generate_text(
    seed: object,
    word_count: int,
    syllable_range: tuple[int, int] = (1, 3),
    consonants: str = "bdfgklmnprst",
) -> str:
    rng = random.Random(repr(seed))

    def generate_word() -> str:
        return "".join(
            rng.choice(consonants) + rng.choice("aeiou")
            for _ in range(rng.randint(*syllable_range))
        )

    return "".join(
        generate_word() + ("\n" if i % 25 == 24 else " ") for i in range(word_count)
    ).strip()


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Return rows covering the edge-case texts, a very long text, a duplicate row, a duplicate ID and nulls in every column."""
    rows = [
        make_document(first_id + i, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text("long", 30_000)])
    ]
    duplicate_row = make_document(first_id - 1, generate_text("repeated", 70))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        make_document(first_id - 1, generate_text("same id", 60)),
        make_document(None, generate_text("no id", 60), None, None),
        make_document(None, None, None, None),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def write_data_folder(
    data_dir: Path, rows: list[tuple] | pa.Table, table_name: str = "documents"
) -> str:
    """Write ``rows`` to table ``table_name`` as two Parquet files and return the data directory path."""
    table = (
        rows
        if isinstance(rows, pa.Table)
        else create_arrow_table(DOCUMENTS_SCHEMA, rows)
    )
    (data_dir / f"{table_name}.parquet").mkdir(parents=True)
    for part_index, part in enumerate(
        (table[: len(table) // 2], table[len(table) // 2 :])
    ):
        pq.write_table(
            part, data_dir / f"{table_name}.parquet" / f"{part_index}.parquet"
        )
    return str(data_dir)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [lit("mine").alias(name) for name in _CONFLICTING_COLUMN_NAMES]
    return df.select("*", *extra_columns, create_map(lit("key"), lit(1)).alias("tags"))


def preserves_conflicting_columns(
    rows: list[dict], replaced: tuple[str, ...] = ()
) -> bool:
    return all(
        row[name] == "mine"
        for row in rows
        for name in _CONFLICTING_COLUMN_NAMES
        if name not in replaced
    ) and bool(rows)


def collect_as_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def count_text_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\) Exchange\nInput .*\btext#", get_physical_plan(df)))


def reference_connected_components(
    node_count: int, edges: list[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node, indexed by node ID."""
    components = [{node} for node in range(node_count)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components
