"""Helpers for building small synthetic corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = "row place start end spans key digest root component kept n_words draw rate copy pos verdict a.b".split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of ``n_words`` random synthetic words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioulnrst")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with new ones."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def documents(spark: SparkSession, rows: list, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs or texts (assigned ids from 0), with extra conflicting columns."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return with_conflicting_columns(
        table(spark, "doc_id long, text string", rows).repartition(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
