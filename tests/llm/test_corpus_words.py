"""Spelling variants and phrase collocations against plain counts. Texts are made up for the tests."""

import itertools
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from riskfold.llm import key_filter, phrases, spelling
from tests.llm.rows import empty_docs, odd_docs


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_reduced_neighbourhood_is_whole():
    words = ["abcdef", "aabbcc", "zzzzzz", "éàbcdx"]
    place, keys = spelling.neighbourhood(words)
    symbols = range(1, spelling.SYMBOLS + 1)

    def key(form):
        value = 0
        for symbol in form:
            value = (value * int(spelling._BASE) + symbol) % 2**64
        return int(spelling._mixed(np.array([value], np.uint64))[0])

    for i, row in enumerate(spelling._symbols(words).tolist()):
        row = tuple(row)
        forms = {row} | {row[:j] + row[j + 1:] for j in range(6)}
        forms |= {row[:j] + (s,) + row[j + k:] for j in range(6) for s in symbols for k in (0, 1)} | {row + (s,) for s in symbols}
        found = keys[place == i].tolist()
        assert len(found) == len(forms) and set(found) == {key(f) for f in forms}


def test_filter_holds_every_key(spark):
    keys = np.random.default_rng(3).integers(0, 2**64, 5000, np.uint64)
    table = spark.createDataFrame([(int(k),) for k in keys[:1000].view(np.int64)], "key long")
    found = key_filter.passes(keys, key_filter.key_filter(table, key_filter.filter_bits(1000)))
    assert found[:1000].all() and found[1000:].mean() < 0.02


def test_spelling_groups_equal_comparing_all_words(spark):
    rng = np.random.default_rng(4)
    stems = ["".join(rng.choice(list("abcdeéß"), 6)) for _ in range(60)]
    words = {w: 5 for w in stems}
    for w in stems:
        for _ in range(4):
            at = int(rng.integers(0, len(w)))
            words[w[:at] + str(rng.choice(["", "a", "b", w[at] + "c"])) + w[at + 1:]] = int(rng.choice([5, 30, 200, 1200]))
    words["x" * 300] = words["x" * 301] = 7
    got = {r["word"]: r for r in spelling.spelling_groups(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    near = {w: [v for v in words if one_edit_apart(v, w)] for w in words}
    form = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: f for w, f in form.items() if words[f] >= 5 * words[w]}
    assert got.keys() == words.keys() and any(f in form for f in form.values())
    for word, row in got.items():
        root = word
        while root in form:
            root = form[root]
        assert (row["form"], row["root"], row["n"], row["n_near"], row["form_n"]) == (
            form.get(word), root, words[word], len(near[word]), words.get(form.get(word)))


def test_words_are_counted_over_whole_texts(spark):
    docs = odd_docs(spark)
    counts = {r["word"]: r["n"] for r in spelling.word_counts(docs, 4, 4).collect()}
    plain = Counter(w for r in docs.collect() for w in re.findall("[a-zà-ÿ]{4,}", r["text"] or ""))
    assert counts == {w: n for w, n in plain.items() if n >= 4} and counts["word"] == 60_000
    assert spelling.spelling_groups(spelling.word_counts(empty_docs(spark))).count() == 0
    assert spelling.misspelt("7", "letter", 1) == "letter"[:(at := spelling.crc32(b"7:letter") % 6)] + "letter"[at + 1:]


def brute_collocations(rows, least, top):
    """Count every phrase in plain Python, then apply the definition."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = re.findall(r"[^\x20\x09]+", re.sub("[A-Z]+", lambda m: m[0].lower(), piece))
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + n])) for n in range(1, 6) for i in range(len(words) - n + 1))
    often = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    inside = {(lang, p[i:j]) for (lang, p), a in often.items() for i, j in itertools.combinations(range(len(p) + 1), 2)
              if 1 < j - i < len(p) and counts[lang, p[i:j]] == a}
    out = []
    for lang in totals:
        found = []
        for (of, p), a in often.items():
            if of == lang and (lang, p) not in inside:
                cuts = [(1000 * a * totals[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
        out += [(lang, i, p.decode(), -a, le, r, totals[lang], -s) for i, (s, a, p, le, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("sample_every", [1, 3, 10**9])
def test_collocations_equal_counting_everything(spark, sample_every):
    """Also with a sample that proposes nothing: every frequent phrase is then found through the border."""
    rng = np.random.default_rng(5)
    words = ["New", "york", "city", "the", "the", "of", "ça", "a\u00a0b", "x\x1cy"]
    rows = [(i, " ".join(rng.choice(words, 30)) + rng.choice([". ", ",", "\n", "\t"]) + "New york  city the the the", lang)
            for i, lang in enumerate(["en", "de", None] * 20)]
    rows += [(None, None, "en"), (98, "", "fr"), (99, "...", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = phrases.collocations(phrases.frequent_phrases(docs, 12, sample_every=sample_every), 30)
    assert sorted(map(tuple, got.collect())) == brute_collocations([(r[2], r[1]) for r in rows], 12, 30)


def test_many_texts_share_blocks_of_counts():
    """Each language's texts, made up, are counted apart but handed on together, at most a row a bucket."""
    docs = pd.DataFrame({"lang": [f"l{i}" for i in range(50)], "text": [f"one two three {i}" for i in range(50)]})
    sampled = pd.concat(phrases._sampled(iter([docs]), 2, 3))
    assert len(sampled) <= 8 and sum(np.frombuffer(c, np.uint32).sum() for c in sampled["counts"]) == 50 * (4 + 3)


def test_scores_are_exact_beyond_64_bits(spark):
    """Counts as of a corpus of 10^14 words, made up."""
    n, a, le, r = 10**14 + 7, 10**12 + 3, 10**13 + 1, 10**12 + 9
    rows = [("en", 0, "", n), ("en", 1, "x", le), ("en", 1, "y", r), ("en", 2, "x y", a)]
    row = phrases.collocations(spark.createDataFrame(rows, "lang string, words int, phrase string, n long")).first()
    assert (row["score"], row["a"], row["n"]) == (1000 * a * n // (le * r), a, n)


def test_no_frequent_phrase_gives_no_rows(spark):
    assert phrases.collocations(phrases.frequent_phrases(empty_docs(spark))).count() == 0
    assert phrases.collocations(phrases.frequent_phrases(odd_docs(spark).where("value <> 6"))).count() == 0
