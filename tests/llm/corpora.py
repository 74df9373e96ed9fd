"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.operators.frames import create_small_df

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    document row row_id digest fingerprint payload block group size count weight rate chance copies copy run shuffle_key
    words passage piece start length ids offset sequence_id score label kept component_id _page _words _salt
    runs spans item_ids n_words _metadata""".split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    """Generate synthetic text with word frequencies heavily skewed towards the start of the vocabulary."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with new, distinct words."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


_DUPLICATED_ROW = (9_007, generate_text(-1, 40))
EDGE_CASE_ROWS = [
    (9_000, None),
    (9_001, ""),
    (9_002, " \t\r\n\x0b\x0c "),
    (9_003, "Solo"),
    (9_004, "\nSOLO "),
    (9_005, "É é \x1c\x00 東京 \U0001f600 <|endoftext|> it's é ́x ΟΔΟΣ Σ"),
    (9_006, generate_text(-2, 60_000)),
    _DUPLICATED_ROW,
    _DUPLICATED_ROW,
    (9_008, "ab" * 20_000),
    (-5, generate_text(-3, 30)),
    (2**62, generate_text(-3, 30)),
    (None, generate_text(-3, 30)),
    (None, generate_text(-4, 30)),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with `doc_id`, `text`, any extra columns and a null column for each conflicting name."""
    df = create_small_df(
        spark, rows, f"doc_id BIGINT, text STRING{extra_schema and ', '}{extra_schema}"
    )
    return df.select(
        "*",
        *(F.lit(None).cast("string").alias(name) for name in CONFLICTING_COLUMN_NAMES),
    )


def brute_force_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component, by brute force."""
    components = {node_id: {node_id} for node_id in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node_id: min(members) for node_id, members in components.items()}
