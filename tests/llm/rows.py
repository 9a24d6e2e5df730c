"""Small tables for the document operators. All texts are made up for the tests."""

DOCS = "doc_id long, text string, lang string, source string, n_chars long, value long"

WORDS = {
    "en": "the house and this river were with that garden then where there which should".split(),
    "de": "das haus und dieser fluss waren nicht schön auch garten über welche können für".split(),
    "es": "la casa y este río estaban con aquel jardín donde también según señor niños".split(),
}


def prose(lang: str, seed: int, n: int = 40) -> str:
    words = WORDS[lang]
    return " ".join(words[(seed * 7 + i * i + i * seed) % len(words)] + ("" if i % 5 else f" w{seed}x{i}") for i in range(n)) + "."


def odd_docs(spark):
    """Nulls, empty and blank texts, ties, repeated rows, a long text, and a column named like internal ones."""
    long_text = " ".join(f"word{i % 5000}" for i in range(60_000))
    rows = [
        (1, None, None, None, None, 1), (2, "", "en", "a", 0, 2), (3, " \n\t ", "en", "a", 4, 3),
        (4, prose("en", 1), "en", "a", 1, 4), (5, prose("en", 1), "en", "b", 1, 5), (5, prose("en", 1), "en", "b", 1, 5),
        (6, long_text, "en", None, 1, 6), (7, "!!! 123", "de", "b", 7, 7), (None, "no id at all", "en", "c", 12, 8),
        (8, prose("de", 2), "de", "c", 1, 9),
    ]
    return spark.createDataFrame(rows, DOCS)


def empty_docs(spark):
    return spark.createDataFrame([], DOCS)
