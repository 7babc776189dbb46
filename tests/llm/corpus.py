"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foldwise.sources.tables import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with columns created by the operators.
CONFLICTING_COLUMNS = (
    "fingerprint root doc score rate copy_no shuffle_key count label tree terms pos col rank "
    "toxic lang_pred source_key place original"
).split()

_SYLLABLES = "ba ke li mo nu pa re si to vu wa xe yo zu dra fle gri plo".split()


def generate_text(seed: int, n_words: int, line_words: int = 12) -> str:
    """Generate lines of synthetic words mixed with a few stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))

    words = [generate_word() for _ in range(n_words)]
    return "\n".join(
        " ".join(words[i : i + line_words]) for i in range(0, n_words, line_words)
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_small_df(spark, enumerate(texts), "doc_id long, text string")


EDGE_CASE_ROWS = [
    (-(2**63), generate_text(1, 60), "en", "web"),
    (-5, None, "en", "web"),
    (0, "", None, "web"),
    (1, " \t\n\r\x0b\x0c", "de", None),
    (2, "x", "de", ""),
    (3, "12345 ... !!!", "en", "books"),
    (4, "İstanbul ß ÉCOLE 😀 中文字 a b \x00 é " * 6, "tr", "books"),
    (5, generate_text(2, 20_000), "en", "web"),
    (6, "a" * 30_000, "en", None),
    (7, "7" * 9000 + " " * 9000 + "<|endoftext|>", None, None),
    (8, generate_text(1, 60), "en", "web"),
    (
        9,
        generate_text(3, 40) + " write to ann@example.com\n\n" + generate_text(1, 60),
        "en",
        "web",
    ),
    (2**63 - 1, generate_text(1, 60).upper(), "en", "books"),
]

# Rows that violate the unique, non-null ID constraint.
NULL_AND_DUPLICATE_ID_ROWS = [
    (None, generate_text(4, 50), "en", "web"),
    EDGE_CASE_ROWS[-2],
    EDGE_CASE_ROWS[-2],
    (None,) * 4,
]


def create_edge_case_documents_df(
    spark: SparkSession, rows: list[tuple] = EDGE_CASE_ROWS
) -> DataFrame:
    """Create a documents DataFrame with an extra string column for each conflicting name."""
    return create_small_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {n: lit("own") for n in CONFLICTING_COLUMNS}
    )
