"""Small test corpora and pure-Python reference implementations. All text is synthetic."""

import random
import re
from collections import defaultdict
from collections.abc import Hashable, Mapping
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = (
    "key value values count node row class_id fingerprint label _key _word _bits _fields _document "
    "_finding _spans _order _block _before _source _plan _page _loss _text _ids _template a.b"
).split()


def generate_text(seed: Hashable, num_words: int, alphabet: str = "aeinorst") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: Hashable) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for edit in range(num_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randint(0, 1)] = generate_text(
            (seed, edit), edit % 2 + 1
        ).split()[1:]
    return " ".join(tokens)


def documents(rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, lang, source)`` rows; lang and source are optional."""
    padded = [(*row, None, None)[:4] for row in rows]
    return create_df(
        DOCUMENTS_SCHEMA,
        [(*row, None if row[1] is None else len(row[1])) for row in padded],
    )


def numbered(texts: list[str | None]) -> DataFrame:
    return documents(list(enumerate(texts)))


def add_extra_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a literal column for each internal and extra name, using the name as its value."""
    return df.withColumns(
        {name: F.lit(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names)}
    )


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def windows(items: list, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def shingles(text: str | None) -> set[tuple]:
    tokens = split_lowercase_words(text)
    return set(windows(tokens, min(5, len(tokens)))) if tokens else set()


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_by_brute_force(sets: Mapping, threshold: str) -> dict:
    """Map each key to its cluster's minimum key, using Jaccard similarity on all overlapping pairs."""
    inverted_index = defaultdict(list)
    for key, elements in sets.items():
        for element in elements:
            inverted_index[element].append(key)
    posting_lists = set(map(tuple, inverted_index.values()))
    edges = [
        (left, right)
        for left, right in {
            pair for keys in posting_lists for pair in combinations(keys, 2)
        }
        if len(sets[left] & sets[right])
        >= Fraction(threshold) * len(sets[left] | sets[right])
    ]
    return find_connected_components(sets, edges)
