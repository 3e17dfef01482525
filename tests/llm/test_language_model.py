"""Training keeps little in memory where the model is put together."""

import tracemalloc

from tablekit.llm import language


def test_a_very_long_word_costs_only_its_own_room(spark):
    words = " ".join(f"{a}{b}{c}{d}" for a in "abcdefghij" for b in "klmnopqrst" for c in "uvwxyzabcd" for d in "efghijklmn")
    docs = spark.createDataFrame([(i, f"{words} {'long' * 1000}", lang) for i, lang in enumerate(["en", "en", "de", "de"])], "doc_id long, text string, lang string")
    tracemalloc.start()
    try:
        model = language.train(docs)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.languages == ["de", "en"] and len(model.words) > 10_000
    assert peak < 50_000_000
