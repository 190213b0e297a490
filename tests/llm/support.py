"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wé".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row node score kept lines words form group bucket tile text_hash n_words labels count weight
    first block window token_ids n_bytes payload line_no
""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(3, 5))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


LONG_TEXT = "\n".join(generate_text(seed, 500) for seed in range(1000, 1060))
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n\t\n"),
    (904, "?! …"),
    (905, LONG_TEXT),
    (None, generate_text(901, 20)),
    (None, None),
    (906, generate_text(902, 20)),
    (906, generate_text(902, 20)),
    (906, generate_text(903, 20)),
    (-907, "Ünï 漢字 🧬 é nul\x00here"),
]


def create_documents_df(spark, rows: list[tuple], id_col: str = "doc_id") -> DataFrame:
    """Create a DataFrame of IDs and texts, with extra columns to expose name collisions."""
    columns = {
        id_col: pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    df = spark.createDataFrame(pa.table(columns))
    return df.withColumns(
        {name: F.lit(f"their {name}") for name in CONFLICTING_COLUMNS}
    )


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"(?:[^\W_]|[̀-ͯ])+", (text or "").lower())


def find_connected_components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the first node, in input order, of its connected component."""
    components = {node: [node] for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] + components[right]
            components.update(dict.fromkeys(merged, merged))
    first_index = {node: n for n, node in reversed(list(enumerate(nodes)))}
    return {node: min(components[node], key=first_index.get) for node in nodes}
