"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc doc_key text_key start end spans row count score token toxic group fingerprint n_words"
    " n_removed kept failure_bits matches stream block weight budget lot offset place parts"
).split()


def random_text(seed: int, n_words: int, vocab_size: int = 5_000) -> str:
    """Generate seeded random text from words of at least four letters."""
    rng = random.Random(str(seed))
    letter_map = str.maketrans("0123456789", "aeiounrstl")
    return " ".join(
        f"wor{rng.randrange(vocab_size)}".translate(letter_map) for _ in range(n_words)
    )


def make_edge_case_rows(first_id: int = 1_000) -> list[tuple]:
    """Build edge-case (id, text) rows.

    Covers nulls, blanks, special characters, very long text, duplicate ids and duplicate rows.
    """
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "Ünï ÜNÏ  ünï x 日本語 \U0001f600 a\x00b\x1c\n\nend ",
        "x" * 70_000,
        " ".join(["again"] * 200),
        random_text(-1, 180_000),
    ]
    rows = list(enumerate(texts, first_id))
    dup_row = (first_id + 20, random_text(-2, 60))
    dup_id = first_id + 21
    rows += [
        dup_row,
        dup_row,
        (dup_id, random_text(-3, 60)),
        (dup_id, random_text(-4, 60)),
    ]
    return [
        *rows,
        (None, random_text(-5, 60)),
        (None, None),
        (-(2**62), random_text(-6, 60)),
    ]


def make_documents(spark, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (id, text) or (id, text, source) tuples."""
    records = [
        {
            "doc_id": i,
            "text": text,
            "source": next(iter(rest), None),
            "n_chars": len(text or ""),
        }
        for i, text, *rest in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def sort_rows(rows) -> list[tuple]:
    """Return rows as deterministically sorted tuples, for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
