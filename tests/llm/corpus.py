"""Small invented documents for the tests: copies, near copies, repeated lines and odd rows."""

import random

SYLLABLES = "ka lo mi ter un va sol bre qui dan fo ri".split()
KIND = "doc_id long, text string, lang string, row_key string, n long, mark string"


def prose(rng, n):
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(2, 4))) for _ in range(n))


def documents(spark, seed=1, n=60):
    """Rows with columns whose names clash with names that operators use inside."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.randint(1, 120)) + "\n" + prose(rng, 12) for _ in range(n)]
    for i in range(0, n, 5):  # copies with one word changed
        words = texts[i].split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += texts[:6] + [texts[0]] * 5 + ["", " \n\t", "one", "one two", "ONE two", "!?", prose(rng, 4000)]
    rows = [(i, t, "en", "x", 1, None) for i, t in enumerate(texts)]
    rows += [(len(rows), None, None, None, None, None), (None, texts[3], "en", "x", 1, None), rows[2], (rows[4][0], texts[9], "en", "x", 1, None)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, KIND)


def no_documents(spark):
    return spark.createDataFrame([], KIND)
