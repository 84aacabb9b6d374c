"""Small made-up documents for the tests: words are drawn from invented
syllables, so no text is real."""

import random

SYLLABLES = {
    "aa": ["the", "ing", "tion", "er", "and", "sh", "ou", "wh"],
    "bb": ["und", "sch", "keit", "ö", "zu", "pf", "ein", "ß"],
    "cc": ["que", "eau", "é", "mente", "ç", "les", "oi", "ai"],
}


def prose(rng: random.Random, lang: str, words: int) -> str:
    own = SYLLABLES[lang]
    return " ".join("".join(rng.choices(own, k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


SCHEMA = "doc_id long, text string, lang string, source string, key string, score double, id long"


def frame(spark, rows):
    """A documents table whose further columns have names that the operators
    use themselves."""
    return spark.createDataFrame([(i, text, lang, source, "x", -1.0, 7) for i, text, lang, source in rows], SCHEMA)


ODD_TEXTS = [None, "", " \n\t ", "one", "12 34 %%", "é", "\n\n\n", "word " * 30_000, "x" * 300_000]
