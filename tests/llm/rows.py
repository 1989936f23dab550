"""Small tables made up for these tests."""

import random

WORDS = "river stone lamp under bridge quiet morning seven green paper window travel market letter cloud".split()


def text(seed: int, n: int = 80) -> str:
    """``n`` random words, always the same for a seed."""
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "s", "ed", "ing", "er"]) for _ in range(n))


def odd_documents(spark):
    """Nulls, empty and very long texts, repeated rows, and columns named like those that the operators add."""
    rows = [
        (1, text(1), "en"), (1, text(1), "en"), (2, text(1), None), (3, None, "en"), (4, "", "en"), (None, text(2), "en"),
        (None, None, None), (5, "\n \t\n", "en"), (6, "word " * 30_000, "en"), (7, text(3) + "\n" + text(3), "en"), (8, "é\U0001d11e あ", "en"),
    ]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    return frame.selectExpr(
        "*", "'x' as counts", "'x' as kept", "'x' as words", "'x' as line", "'x' as h", "'x' as licences", "'x' as ids", "'x' as _text", "'x' as gone", "1 as n_chars"
    )


def labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id bigint, quality int, toxic int")
