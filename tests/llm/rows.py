"""Small made-up tables for the tests of corpus operators, with odd rows in them."""

from __future__ import annotations

import random
import re

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n string, tile int"


def prose(seed: int, n: int) -> str:
    """``n`` invented words in lines of a dozen."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefghilmnoprstu", k=draw.randint(2, 9))) for _ in range(n)]
    return "\n".join(" ".join(words[i:i + 12]) for i in range(0, n, 12))


def documents(spark, texts, sources=("a", "b", None)):
    """A table like ``documents``, with columns more whose names clash with inner ones."""
    return spark.createDataFrame(
        [(i, t, None, sources[i % len(sources)], None if t is None else len(t), "x", 1)
         for i, t in enumerate(texts)], DOCS)


def odd_texts() -> list:
    """Null, empty, blank and very short texts, repeats, and a very long one."""
    long = prose(1, 3000)
    return [None, "", " \n\t ", "one", "ein Wort mehr", "é" * 400, "a" * 1000, long, long,
            long.replace("a", "e", 3), prose(2, 60), prose(2, 60), prose(3, 40).upper(), prose(3, 40)]


def lower(text) -> str:
    """Lower-case A-Z only; null reads as empty."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def split_words(text) -> list:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
