import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, dropped string, component string, hash long, bits int"


def invented(seed: int, n: int) -> str:
    """Made-up words; the same seed gives the same text."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ka", "lo", "mi", "tu", "re", "sa"]) for _ in range(pick.randint(1, 4)))
                    for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls in every column, blank and very long texts,
    copies, repeated rows, and columns named like the operators' own."""
    long = invented(1, 30_000)
    texts = [None, "", " \t\n", "one", "two words", long, long + " end", invented(2, 80), invented(2, 80),
             "A shared line of text\n" + invented(3, 60), "  a SHARED line of text \nother " + invented(4, 60),
             "\n\na shared line of text", "Ünïcode ÄÖ\x00 \u2028 😀 12 " + invented(5, 5), "% % % % %"]
    rows = [(i, t, ["en", "fr", None][i % 3], [None, "host"][i % 2], len(t or ""), "x", "y", i, 1)
            for i, t in enumerate(texts)]
    rows += [rows[7], rows[9], (None, invented(2, 80), None, None, None, None, None, None, None),
             (None, None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
