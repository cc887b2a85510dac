"""Small documents made up for the tests: plain, repeated, odd and long ones."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, code string, part int, id string"


def documents(spark, texts, lang=None):
    """One document per text, with extra columns whose names the library uses itself."""
    lang = lang or (lambda i: None if i % 7 == 0 else "en")
    return spark.createDataFrame(
        [(3 * i + 1, t, lang(i), None if i % 5 == 0 else f"s{i % 3}", None if t is None else len(t), "x", i, None) for i, t in enumerate(texts)], SCHEMA
    )


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 8))) for _ in range(words))


def odd_texts():
    """Null, empty and blank texts, ties, copies, symbols, other scripts and a very long text."""
    return [
        None, "", " \n\t", "one", "One", "?!$ 12", "Ünïcode Çédille x", "日本語 テキスト", prose(1, 30), prose(1, 30), prose(2, 200),
        prose(2, 190) + " tail", "ab " * 400, prose(3, 20000), None, "a\x00b \x1c c", prose(4, 90) + "\n" + prose(2, 200),
    ]
