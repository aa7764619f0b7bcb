"""Small synthetic test corpora and reference implementations for validating the operators."""

import random
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic text. Words have two to eight letters at the default vocabulary size."""
    rng = random.Random(seed)
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(n_words))
    return " ".join(
        "".join(
            "ba ce di fo gu ha je ki lo mu".split()[int(digit)] for digit in word_id
        )
        for word_id in word_ids
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new words."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add placeholder columns whose names collide with those an operator uses."""
    return df.withColumns({name: lit("extra") for name in column_names})


def split_words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def shingle_set(text: str | None, shingle_size: int) -> frozenset:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size, 0) + bool(words))
    )


def min_reachable_ids(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def expected_jaccard_clusters(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    """Compute ``(doc_id, n_shingles, component_id, kept)`` rows by comparing all pairs that share a shingle."""
    shingle_sets = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 9 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in min_reachable_ids(shingle_sets, edges).items()
    ]
