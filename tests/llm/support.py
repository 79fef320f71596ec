"""Small test corpora and shared helpers. All texts are synthetic."""

import random
import re
import string
from collections import Counter

from riskframe.session import local_table

CONFLICTING_COLUMN_NAMES = (
    "identity",
    "Repeat",
    "score",
    "findings",
    "digest",
    "document",
    "repeats",
    "size",
    "rate",
    "fingerprint",
    "shard",
    "_draw",
    "_key",
    "_slice",
    "count",
    "a.b",
)
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ("ka", "lo", "mi", "Ne", "ßu", "té", "ra", "shi", "on", "ül", "pa", "vi")


def random_words(seed, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(seed, n_words: int) -> str:
    return " ".join(random_words(seed, n_words))


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, source) rows that cover edge cases."""
    shared_text = random_text("shared", 70)
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\r\n\v\f ", "web"),
        (4, "One", "books"),
        (5, "Ünï code 😀 \x00 İ two Words", None),
        (6, shared_text, "web"),
        (6, shared_text, "web"),
        (
            7,
            f"{random_text(1, 30)}\n\n{shared_text.replace(' ', '  ', 9)}\t{random_text(2, 5)}",
            "books",
        ),
        (8, random_text(3, 40), "web"),
        (8, random_text(4, 60), "books"),
        (None, shared_text, "web"),
        (None, random_text(5, 20), None),
        (-9, random_text(6, 200_000), "web"),
        (1 << 40, "x" * 70_000, "books"),
        (11, "again " * 130, "web"),
    ]


def documents(spark, rows, n_partitions: int = 3):
    """Create a DataFrame from (doc_id, text) pairs."""
    return local_table(spark, rows, "doc_id bigint, text string").repartition(
        n_partitions
    )


def collect_row_counts(df, *columns) -> Counter:
    """Collect the rows into a Counter of tuples for order-independent comparison."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def find_whitespace_tokens(text: str | None) -> list[re.Match]:
    return list(re.finditer(r"[^\x20\x09-\x0D]+", text or ""))


def positions_to_ranges(positions) -> list[tuple[int, int]]:
    """Merge consecutive positions into half-open ranges."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def least_reachable(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
