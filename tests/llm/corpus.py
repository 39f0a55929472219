"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for intermediate or output columns, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = """anchor before count digest document draw epoch fields figures file first found hits
    hub ids intervals key label leads n_tokens n_words node number offset order part personal_data
    place SCORE score_figures shard size slot start target _lookup_digest_ a.b""".split()


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace. If ``lower`` is set, lowercase ASCII letters only."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def edge_case_rows() -> list[tuple]:
    """Return nulls in each column, blank, non-ASCII and very long text, and duplicate ids and rows."""
    return [
        (900, None, "a"),
        (901, "", None),
        (902, " \t\r\n\x0b\x0c", "a"),
        (903, "ÄPFEL und 梨 🙂 nul\x00byte", "ü"),
        (904, random_text(904, 60_000, 10**6), "b"),
        (905, "x" * 100_000, "b"),
        (None, random_text(906, 50), "a"),
        (None, None, None),
        (907, random_text(907, 50), "a"),
        (907, random_text(908, 50), "b"),
        (909, random_text(909, 50), "a"),
        (909, random_text(909, 50), "a"),
        (-(2**63), "one", "a"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows; ``clashing`` adds colliding columns."""
    rows = [(*row, None)[:3] for row in rows]
    df = spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    ).coalesce(2)
    return df.withColumns(
        dict.fromkeys(COLLIDING_COLUMN_NAMES if clashing else (), lit("extra"))
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row, using only ``columns`` if given."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )
