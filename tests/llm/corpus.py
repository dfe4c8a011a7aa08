"""Helpers for building small test corpora. All generated texts, IDs and labels are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from merchflow.session import create_small_df

# Syllables of synthetic languages: two in Latin script and one in Cyrillic.
SYLLABLES = {
    "north": ["sk", "orn", "vig", "hal", "du", "ström"],
    "south": ["la", "mi", "cé", "po", "ne", "zi"],
    "east": ["до", "ра", "жи", "ну", "ск"],
}


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    """Generate text in a synthetic language. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a three-partition DataFrame with `doc_id`, `text` and any columns in `extra_schema`."""
    return create_small_df(
        spark, rows, f"doc_id bigint, text string{extra_schema and ', '}{extra_schema}"
    ).repartition(3)


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
