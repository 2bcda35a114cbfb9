"""Small test corpora. All texts are synthetic, including the low-quality and edge-case samples."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendprint.session import create_small_dataframe

SYLLABLES = ["ka", "lo", "min", "te", "ra", "sul", "é", "no", "vi", "ber", "a", "to"]

# Texts on which tokenizers and word splitters tend to disagree.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two  SPACES\r\nand\ta tab ",
    "it's we'll 'S ''s .'re 3.14 x</w>y",
    "é ́e J̌ ΟΔΟΣ İstanbul ﬁn",
    "no break em\x85next\x1cseparator\x00nul",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "日本語のテキスト 😀👩‍👩‍👧 ▁piece▁ <s> </s> <unk>",
    "ab" * 700 + " " + "!" * 300,
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row size group unit shard position count root first vector tile label content id mark cluster"
).split()


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words. Different seeds share almost no word 5-grams."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = (
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, words, 9)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).rstrip()


def junk(seed: int, words: int = 120) -> str:
    """Generate low-quality text: repetitive, uppercase or symbol-heavy, depending on the seed."""
    tokens = prose(seed, words).split()
    variants = [
        [word for word in tokens[:4] for _ in range(words // 4)],
        [f"{word.upper()}!!" for word in tokens],
        [f"{word}###" for word in tokens],
    ]
    return " ".join(variants[seed % 3])


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return create_small_dataframe(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a string column for each name in `INTERNAL_COLUMN_NAMES` and ``extra_names``."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*INTERNAL_COLUMN_NAMES, *extra_names)}
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
