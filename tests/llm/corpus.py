"""Small test corpora. All texts here are synthetic, and some are deliberately malformed."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "one",
    " leading and trailing ",
    "two  spaces,\ttabs\nand\r\nline ends \n",
    "It's O'Neil's, they'll say: ''s 're' we've",
    "ÉTÉ été Straße İstanbul ǅ J\u030c e\u0301 \u0301x",
    "no\u00a0break \u00a0 \u3000 wide\u2003 \u2003x \x85 y \u2581 z \u2581\u2581 w",
    "中文没有空格" * 30,
    "👩\u200d👩\u200d👧 🙂🙂🙂 \x00 \x1f \ufeff \ufffd",
    "<s> </s> <unk> <|endoftext|> a<|startoftext|>b <0x41>",
    "1234567890 3.14 1,000",
    "x" * 5000,
    "word " * 3000,
]
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "kept",
    "score",
    "row",
    "node",
    "hash",
    "size",
    "text_key",
    "label",
    "line",
    "word",
    "n_tokens",
    "component_id",
    "keep_id",
    "token_ids",
    "length",
    "offset",
    "payload",
    "content",
    "a.b",
)


def documents(spark, rows):
    """Build a DataFrame from (id, text) tuples or auto-numbered texts, plus conflicting columns."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return with_conflicting_columns(
        frame(spark, "doc_id long, text string", rows).repartition(3)
    )


def with_conflicting_columns(df):
    extra_columns = (
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.select("*", *extra_columns)


def make_edge_case_rows():
    """Return edge-case (id, text) rows, including a null id, a duplicate row and a reused id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id at all"),
        (5, EDGE_CASE_TEXTS[5]),
        (4, "another text"),
    ]


def read_sample_rows(data_dir, table):
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_random_texts(seed, count, longest):
    """Generate random texts from characters and words that affect token boundaries."""
    fragments = [
        *"aab  \n\t'.!1é中🙂\u00a0\u2581\u3000\u0301",
        "'ll",
        "'s",
        " the",
        "ing",
        "<s>",
        "   ",
    ]
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(longest))) for _ in range(count)
    ]


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted([find_root(src), find_root(dst)])
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
