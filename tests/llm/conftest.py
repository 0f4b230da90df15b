import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, tokens int"


def prose(seed: int, size: int) -> list[str]:
    """Made-up words."""
    chance = random.Random(seed)
    return ["".join(chance.choice("abcdeimnorstu") for _ in range(chance.randint(2, 9))) for _ in range(size)]


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Made-up texts: empty, blank, very short and very long ones, copies, near copies and shared passages."""
    base, passage = prose(1, 200), prose(2, 60)
    near = [*base[:100], "changed", *base[101:]]
    return [
        None, "", " \n\t ", "one", "One", "a b c d", "A b\nc  d", "ñandú 東京 🙂 " * 4, " ".join(base), " ".join(base),
        " ".join(base).upper(), " ".join(near), " ".join([*prose(3, 90), *passage]), " ".join([*passage, *prose(4, 40)]),
        " ".join(passage[:13]), " ".join(passage[:12]), " ".join(prose(5, 30000)), "same line\n" * 9, "x" * 50000,
        "word " * 300, " ".join(f"{w}***" for w in prose(6, 80)), "\n".join(" ".join(prose(7, 12)) for _ in range(4)),
    ]


@pytest.fixture(scope="session")
def odd_rows(odd_texts) -> list[tuple]:
    rows = [(7 * at % 23, text, None if at % 5 == 0 else "en", None, None if text is None else len(text), "x", at)
            for at, text in enumerate(odd_texts)]
    return [*rows, rows[8], rows[3]]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """Rows with nulls, two rows repeated outright, and columns named like results."""
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
