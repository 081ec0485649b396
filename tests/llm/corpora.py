"""Documents that the tests make up."""

import random


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(n)]


def documents(spark, rows):
    """``doc_id, text, lang, source, n_chars`` and a column whose name operators use themselves."""
    rows = [(i, t, "en", s, None if t is None else len(t), "x") for i, t, s in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, set_id string")
