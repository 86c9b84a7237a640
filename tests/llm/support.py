"""Synthetic text generation, pure-Python reference implementations and shared test helpers."""

import random
import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "ve", "dor", "pi", "an", "es", "ol"]


def generate_text(
    seed: object, num_words: int, syllables: list[str] = SYLLABLES
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("extra") for name in names})


def compute_degrees_and_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict:
    """Map each id to its degree and the minimum id in its connected component."""
    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    result = {}
    for root in sorted(ids):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in result:
                result[node] = len(neighbours[node]), root
                frontier += neighbours[node]
    return result


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
