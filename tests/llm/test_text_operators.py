"""Rule ledger, SimHash groups, fingerprints and packing against plain Python."""

import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
import xxhash

from riskfold.llm import imatch, packing, quality_rules, simhash
from tests.llm.rows import empty_docs, odd_docs, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_measurements_equal_plain_counts(spark):
    cycle = " ".join("a b c d e f g h i".split() * 3)
    texts = [None, "", cycle, "x " + cycle + " y\nsame line\nsame line\n \n \nend", "a#b $ | |", " lead  and\u00a0trail ", "w " * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(quality_rules.ledger(docs))
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = defaultdict(list)
        for k in range(len(words) - 7):
            windows[tuple(words[k:k + 8])].append(k)
        covered = {k + j for at in windows.values() if len(at) > 1 for k in at for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                    len(lines) - len(set(lines)), len(covered))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected


def test_policies_and_ablation_follow_from_bits(spark):
    docs = spark.createDataFrame([(1, "few words"), (2, "w " * 30), (3, "# " * 5), (4, prose("en", 3))], "doc_id long, text string")
    ledger = quality_rules.ledger(docs)
    assert {r["doc_id"] for r in ledger.where(quality_rules.passes("web-1")).collect()} == {4}
    rules = {r["rule"]: (r["failed"], r["only_this_rule"]) for r in quality_rules.ablation(ledger, "base").collect()}
    assert rules == {"few_words": (2, 2), "repeated_windows": (1, 1)}


def test_covering_masks_miss_no_pair():
    masks = simhash.covering_masks(list(range(64)), 3)
    rng = np.random.default_rng(1)
    for _ in range(3000):
        flips = sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
        assert any(not m & flips for m in masks)


def test_large_buckets_are_split_without_losing_links():
    rng = np.random.default_rng(2)
    flips = np.array([sum(1 << int(b) for b in rng.choice(30, 4, replace=False)) for _ in range(1500)], np.uint64)
    values = np.unique(flips)
    near = np.triu(np.bitwise_count(values[:, None] ^ values) <= 3, 1)
    expected = {(int(values[a]), int(values[b])) for a, b in zip(*np.nonzero(near))}
    found = {tuple(sorted(p)) for p in simhash._links(values, 3, list(range(30)))}
    assert len(values) > simhash.COMPARED_AT_ONCE and found == expected


def plain_fingerprint(text):
    words = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    rows = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in rows]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark):
    base = prose("en", 9, 400)
    texts = {1: base, 2: base + " more", 3: base.upper(), 4: "ÄÖ Ü", 5: "", 6: None, 7: prose("de", 4, 300), 8: "Two words", 9: base}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = by_id(simhash.near_duplicates(docs))
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {i: r["value"] % 2**64 for i, r in got.items()} == prints
    root = {i: i for i in texts}
    for _ in texts:  # smallest reachable id, by repeated relaxation
        for a in texts:
            for b in texts:
                if bin(prints[a] ^ prints[b]).count("1") <= 3:
                    root[a] = min(root[a], root[b])
    assert {i: r["component_id"] for i, r in got.items()} == root
    assert root[9] == root[3] == 1 and root[6] == 5


def test_one_row_of_each_group_stays(spark):
    docs = odd_docs(spark)
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted(r["doc_id"] or 0 for r in rows) == [0, 1, 4, 6, 7, 8]
    assert simhash.one_per_group(empty_docs(spark)).count() == 0
    repeated = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "x y z"), (None, "x y z")], "doc_id long, text string")
    assert simhash.one_per_group(repeated).count() == 2


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 101)], "a long, b long")
    roots = {r["value"]: r["root"] for r in simhash.components(links).collect()}
    assert roots == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_edited_texts_stay_alike(spark):
    texts = {i: prose(("en", "de", "es")[i % 3], i, 60 + i) for i in range(1, 40)}
    docs = spark.createDataFrame([(i, t) for i, t in texts.items()] + [(99, None)], "doc_id long, text string")
    known = imatch.lexicon(docs)
    got = by_id(imatch.edit_resistance(docs, known, shards=5))
    order = sorted(texts) + [99]
    for i, j in zip(order, order[1:] + order[:1]):
        text, following = texts.get(i, ""), texts.get(j, "")
        cut = len(text) // 4
        changed = text[:len(text) - cut] + following[:cut]
        assert (got[i]["n_chars"], got[i]["edited_sha256"]) == (len(text), sha256(changed.encode()).hexdigest())
        assert got[i]["edited_fingerprint"] == imatch.fingerprint(imatch.term_hashes(changed), known)
    alike = [got[i]["near_edited"] - got[i]["near_next"] for i in texts]
    assert np.mean(alike) > 0.25


@pytest.mark.parametrize("near", [False, True], ids=["copies", "near copies"])
def test_edited_texts_stay_alike_in_a_large_copy_group(spark, near):
    # Made-up texts; every third is a copy of one text, or that text with three words of its own.
    copied = prose("en", 1000, 80)
    texts = [prose(("en", "de", "es")[i // 3 % 3], i, 80) if i % 3 else copied + f" a{i} b{i} c{i}" * near for i in range(90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(imatch.edit_resistance(docs, imatch.lexicon(docs), shards=3))
    assert np.mean([got[i]["near_edited"] for i in range(0, 90, 3)]) > 0.35
    assert np.mean([got[i]["near_edited"] for i in range(90) if i % 3]) > 0.35


def test_lexicon_counts_each_text_once(spark):
    # Made-up texts: "often" is in one of four different texts, though in most rows.
    texts = ["often all"] * 7 + ["one all", "two all", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    known = imatch.lexicon(docs, most_share=0.5)
    assert set(known) == set(imatch.term_hashes("often one two"))


def test_fingerprints_of_odd_rows(spark):
    docs = odd_docs(spark)
    rows = imatch.with_fingerprints(docs, imatch.lexicon(docs)).collect()
    same = {r["fingerprint"] for r in rows if r["doc_id"] in (4, 5)}
    assert len(rows) == 10 and len(same) == 1
    assert imatch.edit_resistance(docs.select("doc_id", "text"), np.zeros(0, np.uint64)).count() == 10
    assert imatch.edit_resistance(empty_docs(spark).select("doc_id", "text"), imatch.lexicon(empty_docs(spark))).count() == 0


@pytest.mark.parametrize("capacity", [16, 100])
def test_packing_round_trip(spark, capacity):
    tokenizers = pytest.importorskip("tokenizers")
    import os
    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = odd_docs(spark).where("doc_id <> 5")
    docs = docs.union(spark.createDataFrame([(10, "a<|endoftext|>b <|endoftext|>", "en", "a", 1, 1)], docs.schema))
    packed = packing.pack(packing.token_pieces(docs, capacity=capacity), capacity).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    ids, places = defaultdict(list), defaultdict(list)
    for r in sorted(packed, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(ids[r["doc_id"]])
        assert r["piece"] == 0 or r["length"] == capacity
        ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert ids == {i: reference.encode(t or "", add_special_tokens=False).ids + [2] for i, t in texts.items()}
    for pieces in places.values():
        ends = 0
        for offset, length in sorted(pieces):
            assert offset == ends
            ends += length
        assert ends <= capacity
    total = sum(map(len, ids.values()))
    assert len(places) <= -(-total // capacity) * 1.02 + 1


def test_packing_without_rows_and_with_clashing_columns(spark):
    pieces = spark.createDataFrame([(5, "a", 1), (5, "b", 2), (10, "c", 3)], "length long, rows string, offset long")
    assert len({r["sequence_id"] for r in packing.pack(pieces, 10).collect()}) == 2
    assert packing.pack(pieces.limit(0), 10).count() == 0
