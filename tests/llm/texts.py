"""Small invented corpora for the tests, with copies, near copies and odd rows."""

import random

from pyspark.sql import DataFrame, SparkSession

ODD_TEXTS = [None, "", " \t\n", "one", "one", "été café \U0001f600 \x0b end", "x" * 5000, "same same same " * 120]


def invented_texts(seed: int = 3) -> list[str | None]:
    """Texts of random words; some repeat others wholly, nearly or in part."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeinorst", k=draw.randint(2, 7))) for _ in range(400)]
    fresh = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    passage = fresh(45)
    texts = [fresh(draw.randint(30, 200)) for _ in range(40)]
    texts += [list(t) for t in texts[:6]]
    for t in texts[6:14]:
        near = list(t)
        near[len(near) // 2] = "changed"
        texts.append(near)
    texts += [fresh(15) + passage + fresh(15) for _ in range(6)] + [passage + fresh(5) + passage]
    return [" ".join(t) for t in texts] + ODD_TEXTS


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    rows = [(k, t, "en", "s", len(t or "")) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
