import random

import pytest

# Syllables for invented prose; the texts are made up for the tests.
SYLLABLES = {"en": ["the", "er", "on", "st", "and", "th", "ing", "ly", "ou"],
             "de": ["sch", "ung", "der", "ich", "ein", "keit", "ü", "ß", "ver"],
             "fr": ["eau", "ment", "que", "é", "les", "tion", "oi", "è", "ré"]}


def prose(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture()
def corpus():
    """Made-up documents: three languages, copies, near copies and odd rows."""
    rng = random.Random(5)
    rows = []
    for i in range(240):
        lang = ("en", "de", "fr")[i % 3]
        source = "big" if i % 2 else f"s{i % 7}"
        rows.append((i, prose(rng, lang, rng.randint(30, 200)), lang, source))
    for i in range(240, 270):  # exact copies
        rows.append((i, *rows[i - 240][1:]))
    for i in range(270, 330):  # one word replaced
        words = rows[i - 270][1].split()
        words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words), *rows[i - 270][2:]))
    odd = [None, "", " \n ", "one", "two words", "123 456 !!", "Été \U0001f600 \x00 end", "x" * 5000,
           prose(rng, "en", 20000)]
    rows += [(330 + k, text, None if k % 2 else "en", None if k % 3 else "tiny") for k, text in enumerate(odd)]
    return rows


@pytest.fixture()
def documents(spark, corpus):
    """The corpus as a table whose extra columns clash with names the operators use."""
    rows = [(*row, "extra", 7, "other", 9, 0) for row in corpus]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, component string, "
                                       "size int, id string, copies int, key int").repartition(5)


@pytest.fixture()
def no_documents(documents):
    return documents.where("false")
