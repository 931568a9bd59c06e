import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Made-up texts: null, empty, blank, repeated, near copies, shared passages, other scripts, one very long."""
    rng = random.Random(5)
    base = [sentence(rng, rng.randint(20, 200)) for _ in range(25)]
    shared = sentence(rng, 90)
    edited = base[3].split(" ")
    edited[10] = "changed"
    return [
        None, "", "   \n\t", "x", "A B c", "½ 123 !!!", "Ünïcödé ÄÖ 中文 текст", "tab\tand\x0bvertical\x0cform\r\nfeed",
        *base, base[0], base[0], base[1], " ".join(edited),
        *(sentence(rng, rng.randint(5, 40)) + " " + shared + " " + sentence(rng, rng.randint(5, 40)) for _ in range(5)),
        "ab " * 700, "same line here\n" * 60, sentence(rng, 15_000),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The odd texts with ids, of which one is missing and one comes twice; one row is a full repeat."""
    rows = [(i, text, "en" if i % 3 else None, f"s{i % 4}" if i % 7 else None, 0) for i, text in enumerate(odd_texts)]
    rows[9] = (None, *rows[9][1:])
    rows[12] = (11, *rows[12][1:])
    rows.append(rows[15])
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def no_benchmark(spark):
    return spark.createDataFrame([], "item_id long, text string")
