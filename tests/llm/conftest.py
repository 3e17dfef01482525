import random

import pytest

# All texts below are made up for the tests, personal data included.
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so") for b in ("", "ba", "den", "fil", "go", "hun", "jar")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="session")
def rows():
    """(doc_id, text, lang, source): copies in other case, near copies, shared passages, odd texts."""
    rng = random.Random(5)
    texts = [sentence(rng, rng.choice([1, 3, 6, 30, 120])) for _ in range(60)]
    for text in texts[:12]:
        words = text.split()
        for at in rng.sample(range(len(words)), k=min(len(words), rng.choice([0, 1, 2, 4]))):
            words[at] = rng.choice(WORDS)
        texts.append(" ".join(words))
    passage = sentence(rng, 90)
    texts += [f"{sentence(rng, 20)} {passage} {sentence(rng, 30)}" for _ in range(5)]
    texts += [texts[3].upper(), texts[3], texts[3], "É é", "é É", "", None, " \n ", "12 34", "a" * 5000, "ab" * 900, sentence(rng, 9000)]
    return [(i * 7 % 1000, t, ("xx", "yy", None)[i % 3], (None, "s1", "s1", "s1", "s2", "")[i % 6]) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows with more columns, whose names the operators may use themselves."""
    full = [(*r, 1, "k", 2, "x", None) for r in rows]
    return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, size int, key string, id int, n string, start long").repartition(3).cache()
