"""Synthetic documents for testing the corpus operators."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi ne ru sa ti vo é ñu ber gan".split()

# Intermediate and output column names of the operators, used to test for name collisions.
CLASHING_NAMES = (
    "doc digest kept size node count line site words failures removed piece shard slot first row"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 1500) -> str:
    """Generate text from synthetic words, skewed toward the start of the vocabulary."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) + 12 for _ in range(num_words))
    return " ".join(
        "".join(_SYLLABLES[n // 12**k % 12] for k in range(3)) for n in word_ids
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text`` with new ones."""
    rng = random.Random(seed)
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, ``extra_ddl`` columns and ``CLASHING_NAMES``."""
    df = spark.createDataFrame(
        list(rows), f"doc_id long, text string{extra_ddl and ', '}{extra_ddl}"
    )
    return df.coalesce(3).withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("theirs")))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge cases: null, empty, blank and long texts, null and reused IDs, duplicate rows."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\r "),
        (904, "x"),
        (905, generate_text(905, 30_000)),
        (906, generate_text(906, 80)),
        (906, generate_text(906, 80)),
        (907, generate_text(907, 70)),
        (907, generate_text(908, 70)),
        (None, generate_text(909, 90)),
        (None, None),
        (-5, "naïve 😀 \x00     text " + generate_text(910, 60)),
    ]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns of ``df`` and count the occurrences of each row."""
    return Counter(tuple(row) for row in df.select(*columns).collect())
