"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Hashable, Iterable, Mapping
from fractions import Fraction
from itertools import combinations, count, cycle
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from macadam.llm.tables import BENCHMARK, CONVERSATIONS, DOCUMENTS, LABELS, PAGES
from macadam.spec import TableSpec, parse_schema
from tests.support import create_dataframe, write_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "One",
    "one  TWO",
    "\x00\u00a0É😀",
    "x" * 100_000,
    "1 2, 3!",
]

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    """item size bucket digest component leader text_hash _key_doc_id is_copy removed
    n_removed_words findings hits items n_words guess lang_pred score toxic quota epoch weight hash
    outcome host rule terms rank segment side fork chosen tokens""".split()
)


def random_words(seed: Hashable, n_words: int, vocabulary: int = 50_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def random_text(seed: Hashable, n_words: int, vocabulary: int = 50_000) -> str:
    return " ".join(random_words(seed, n_words, vocabulary))


def apply_random_edits(text: str, seed: Hashable, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = parse_schema(schema_ddl)
    return create_dataframe(
        spark, schema, (dict(zip(schema.names, row)) for row in rows)
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def spaced_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def alphanumeric_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def shingles(text: str | None, size: int) -> set[tuple]:
    words = spaced_words(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def is_similar(a: set, b: set, threshold: float) -> bool:
    return bool(a and b) and Fraction(len(a & b), len(a | b)) >= Fraction(
        str(threshold)
    )


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_clusters(texts: Mapping, shingle_size: int, threshold: float) -> dict:
    shingle_sets = {key: shingles(text, shingle_size) for key, text in texts.items()}
    edges = (
        pair
        for pair in combinations(shingle_sets, 2)
        if is_similar(*map(shingle_sets.get, pair), threshold)
    )
    return reference_components(shingle_sets, edges)


def write_rows(tables_dir: Path, spec: TableSpec, rows: Iterable[tuple]) -> None:
    write_table(tables_dir, spec, (dict(zip(spec.columns, row)) for row in rows))


def write_edge_case_corpus(tables_dir: Path) -> None:
    base = random_text("base", 120)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base,
        base.upper(),
        apply_random_edits(base, 1, 1),
        random_text("long", 30_000),
    ]
    langs = cycle(["en", None])
    sources = cycle([None, "a", ""])
    write_rows(tables_dir, DOCUMENTS, zip(count(-200, 100), texts, langs, sources))
    write_rows(
        tables_dir, LABELS, zip(range(0, 3000, 100), cycle([None]), cycle([0, 1, None]))
    )
    items = {
        9: base[:200],
        10: base[100:300],
        11: None,
        12: "",
        13: "One, two",
        14: "one",
    }
    write_rows(tables_dir, BENCHMARK, items.items())
    urls = [
        None,
        "",
        "org/",
        "x://org",
        "x://ORG/",
        "://.org/?q",
        "http://forg/",
        "a://b.org?/",
    ]
    urls += [
        "a://É.Example.org/es/#x",
        "a://example.org/ES/",
        "a://x.example.org/en/12\n",
    ]
    urls += [
        "a://myexample.org/es/",
        "a://x.com:80/de/",
        "a://x.net/y.com/de/",
        "?://com/de/://c",
    ]
    write_rows(tables_dir, PAGES, zip(count(), urls, urls))
    write_rows(tables_dir, CONVERSATIONS, [(1,)])


def write_empty_corpus(tables_dir: Path) -> None:
    for spec in (DOCUMENTS, LABELS, BENCHMARK, PAGES, CONVERSATIONS):
        write_table(tables_dir, spec, [])
