"""Corpus operators against brute-force versions, on small rows made up for the tests.

The rows hold nulls, empty texts, repeated rows, ties and columns whose names the operators use inside.
"""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import os
import random
import re

import numpy as np
import pytest

from shopmarts.llm import (bpe, components, decontamination, importance_resampling, language_id, licenses,
                           near_duplicates, nearest, repeated_passages, toxicity)
from tests.conftest import spark  # noqa: F401 the session fixture

WORDS = ["alpha", "Beta", "gamma,", "delta", "straße", "épée", "zeta.", "eta", "theta", "iota", "kappa", "MU"]
SCHEMA = "doc_id long, text string, lang string, key string, words string, part string"


def made_up_texts() -> list[str | None]:
    """Random word sequences with exact copies, near copies and shared passages."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(WORDS) + str(rng.randint(0, 40)) for _ in range(n))
    base, passage = prose(120), prose(60)
    near = [" ".join("changed" if i == at else w for i, w in enumerate(base.split())) for at in (3, 40, 90)]
    return [None, "", " \n\t", "one", "one", "two words", base, base, *near, prose(50) + " " + passage, passage + "\n" + prose(70), prose(30), "ä" * 900, prose(3000)]


@pytest.fixture(scope="module")
def documents(spark):  # noqa: F811
    rows = [(i, t, "en", "x", "y", "z") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):  # noqa: F811
    return spark.createDataFrame([], SCHEMA)


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates_equal_all_pairs(documents, nothing):
    sets = {}
    for i, text in enumerate(made_up_texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(documents).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_components_of_a_long_path(spark):  # noqa: F811
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    roots = {r["node"]: r["root"] for r in components.components(links).collect()}
    assert len({roots[i] for i in range(61)}) == 1 and roots[100] == roots[101] != roots[0]


def test_repeated_passages_equal_all_windows(documents, nothing):
    raw = [(t or "").encode() for t in made_up_texts()]
    counts = collections.Counter(b[k:k + 200] for b in raw for k in range(len(b) - 199))
    expected = {}
    for i, b in enumerate(raw):
        gone = {x for k in range(len(b) - 199) if counts[b[k:k + 200]] > 1 for x in range(k, k + 200)}
        kept = bytes(c for x, c in enumerate(b) if x not in gone)
        expected[i] = (len(b), len(gone), sum(x - 1 not in gone for x in gone), hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in repeated_passages.passage_removal(documents).collect()} == expected
    assert repeated_passages.passage_removal(nothing).count() == 0


@pytest.mark.parametrize("common", [1_000, 0, 1])
def test_short_texts_with_inner_repeats_equal_all_windows(spark, monkeypatch, common):  # noqa: F811
    """Texts a little longer than the window, in which shorter strings repeat, some of them as copies or equal rows."""
    monkeypatch.setattr(repeated_passages, "COMMON", common)  # all, no or some anchors count as common
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choice("abcdefghij ") for _ in range(n))
    texts = []
    for _ in range(250):
        inner = letters(rng.randint(64, 120))
        text = letters(rng.randint(0, 60)) + inner + letters(rng.randint(0, 40)) + inner + letters(rng.randint(0, 90))
        texts += [text, *([letters(30) + text[rng.randint(0, 30):] + letters(20)] if rng.random() < 0.2 else [])]
    rows = [*enumerate(texts), (3, texts[3]), (4, texts[4]), (4, texts[4])]
    counts = collections.Counter(t[k:k + 200] for _, t in rows for k in range(len(t) - 199))
    gone = {i: len({x for k in range(len(t) - 199) if counts[t[k:k + 200]] > 1 for x in range(k, k + 200)}) for i, t in rows}
    found = repeated_passages.passage_removal(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows) and {r["doc_id"]: r["n_removed"] for r in found} == gone


def test_cuts_spare_whole_characters_and_clashing_columns(spark):  # noqa: F811
    """The passage begins and ends inside other characters; one of the texts holds a replacement character of its own."""
    passage = "é".join(random.Random(2).choices(["word", "other", "third", "last"], k=60))
    texts = ["ab\ufffd " + passage + " tail", "ä" + passage + "ö end", "unique text"]
    docs = spark.createDataFrame([(i, t, len(t), "r", 1) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int, removed string, `a column` int")
    found = {r["doc_id"]: r for r in repeated_passages.shortened(docs).collect()}
    assert sorted(found) == [0, 1, 2] and found[2]["text"] == texts[2] and found[0]["removed"] == "r" and found[0]["a column"] == 1
    assert {found[0]["text"], found[1]["text"]} in ({texts[0], "äö end"}, {"ab\ufffd  tail", texts[1]})
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())
    assert repeated_passages.without_repeats(docs).columns == ["doc_id", "text", "n_chars", "a column", "removed", "kept"]


@pytest.mark.parametrize("common", [1_000, 0])
def test_keeping_the_first_copy_leaves_every_window_once(documents, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    kept = repeated_passages.without_repeats(documents)
    assert kept.columns[:6] == documents.columns
    found = [bytes(r["kept"]) for r in kept.select("kept").collect()]
    windows = collections.Counter(b[k:k + 200] for b in found for k in range(len(b) - 199))
    assert max(windows.values()) == 1


def test_keeping_the_first_copy_leaves_one_of_equal_rows(spark):  # noqa: F811
    text, short = made_up_texts()[6], "short text"
    rows = [(1, text), (1, text), (1, text), (2, short), (2, short), (3, "a" * 250), (4, text), (5, text[::-1])]
    found = collections.defaultdict(list)
    for r in repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found[r["doc_id"]].append(bytes(r["kept"]).decode())
    assert sorted(found[1] + found[4]) == ["", "", "", text]
    assert found[2] == [short, short] and found[3] == ["a"] and found[5] == [text[::-1]]


def test_decontamination_and_licences_equal_word_search(spark):  # noqa: F811
    item = " ".join(f"w{i}" for i in range(20))
    texts = [None, "", "no match", "x " + item.upper() + " y", "W3 w4", "Released under the MIT License. GNU, General Public-License", "mit license mit license", "w0 " * 13]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(3, texts[3], 1)], "doc_id long, text string, word int")
    items = spark.createDataFrame([(1, item), (2, "w3 w4"), (3, None), (4, "")], "item_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in decontamination.contamination(docs, items).collect()}
    assert found[3] == (22, 20, ["1", "2"], True) and found[4] == (2, 2, ["2"], True)
    assert found[0] == found[1] == (0, 0, [], False) and found[7] == (13, 0, [], False)
    assert decontamination.contamination(docs, items.limit(0)).where("contaminated").count() == 0
    named = {r["doc_id"]: tuple(r)[1:7] for r in licenses.licenses(docs).collect()}
    assert named[5] == (9, 2, 3, 5, "gpl,mit", "gpl,mit") and named[6] == (4, 2, 0, 2, "mit", "mit") and named[0] == (0, 0, None, None, "", "")


def test_licence_texts_are_found_without_their_title(spark):  # noqa: F811
    """Licence texts as they stand in source files, wrapped and slightly changed."""
    gpl = """# Tool is free software; you can redistribute it and/or modify it under the terms of the GNU General
        # Public License as published by the Free Software Foundation, either version 3 of the License, or
        # (at your option) any later version."""
    body = {label: text for text, label, _ in licenses.TEMPLATES}
    texts = {
        "gpl,gpl-3.0": gpl, "gpl,gpl-2.0": gpl.replace("either version 3", "version 2"), "mit": "Copyright 2020 A. Person\n" + body["mit"],
        "bsd,bsd-3-clause": body["bsd"].replace("Redistributions in", "2. Redistributions in") + " 3. " + body["bsd-3-clause"].replace("copyright holder", "University"),
        "isc": body["isc"].replace("and/or", "and"), "lgpl-2.1": body["lgpl-2.1"], "bsl-1.0": body["bsl-1.0"],
        "": " ".join(sorted(body["mit"].split())), "gpl": "GNU General Public License " + "word " * 50 + "version 3 of the License",
    }
    docs = spark.createDataFrame([(labels, "before " * 30 + text) for labels, text in texts.items()], "doc_id string, text string")
    found = {r["doc_id"]: (r["labels"], r["score"]) for r in licenses.licenses(docs).collect()}
    assert found == {labels: (labels, {"": 0.0, "gpl": 0.5}.get(labels, 1.0)) for labels in texts}


def test_bpe_equals_the_tokenizers_library(spark):  # noqa: F811
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    other = tokenizers.Tokenizer.from_file(path)
    texts = [None, "", "It's <|endoftext|> 12½ ΟΔΥΣΣΕΥΣ é 你好 😀", "a" * 500, "the theory of the thing's", *made_up_texts()[6:9]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in bpe.encode_documents(docs, digests=False).collect():
        ids = other.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids and r["n_tokens"] == len(ids)
        assert r["decoded"] == other.decode(ids, skip_special_tokens=False)


def test_words_around_the_length_bound_equal_the_library(spark):  # noqa: F811
    """Words of 39 to 41 bytes, both in the lexicon and unseen."""
    other = pytest.importorskip("tokenizers").Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [" ".join([c * (n // len(c.encode()))] * 3) for n in (38, 39, 40, 41, 42) for c in ("-", "x", "ж")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    vocabulary = bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for words in ([], bpe.frequent_words(docs)):
        for r in bpe.encoded(docs, vocabulary, bpe.compile_lexicon(words, vocabulary)).collect():
            assert np.frombuffer(r["ids"], "<u4").tolist() == other.encode(texts[r["doc_id"]], add_special_tokens=False).ids


def test_the_most_frequent_words_come_with_ties_in_order(spark):  # noqa: F811
    text = " ".join(f"{w} " * n for w, n in (("d", 3), ("b", 5), ("c", 3), ("a", 3), ("e", 1)))
    docs = spark.createDataFrame([(text,), (None,)], "text string")
    assert [bpe.frequent_words(docs, size) for size in (0, 1, 3, 9)] == [[], ["b"], ["b", "a", "c"], ["b", "a", "c", "d", "e"]]


def test_nearest_equals_all_products(spark):  # noqa: F811
    rng = np.random.default_rng(3)
    vectors = rng.integers(-20, 20, (400, 6))
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    data = spark.createDataFrame([*rows, (900, None)], "vec_id long, vector array<long>")
    found = collections.defaultdict(list)
    for r in nearest.nearest(data.where("vec_id % 50 = 0"), data).orderBy("rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    for q in range(0, 400, 50):
        scores = vectors @ vectors[q]
        assert found[q] == [(int(i), int(scores[i])) for i in sorted(range(400), key=lambda i: (-scores[i], i)) if i != q][:10]
    assert nearest.nearest(data.where("vec_id = 900"), data).count() == nearest.nearest(data, data.where("vec_id = 900")).count() == 0


def test_language_and_toxicity_of_held_out_texts(spark):  # noqa: F811
    """Two invented languages; the insult is invented too."""
    rng = random.Random(1)
    syllables = {"aa": ["ba", "lo", "mi", "ta"], "bb": ["krz", "szt", "ch", "ow"]}
    text = lambda lang: " ".join("".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(60))
    rows = [(i, text("aa" if i % 2 else "bb") + (" GR0BIAN" if i % 5 == 0 else ""), "aa" if i % 2 else "bb", int(i % 5 == 0)) for i in range(200)]
    docs = spark.createDataFrame([*rows, (500, None, "aa", 0), (501, "12 34", None, None)], "doc_id long, text string, lang string, toxic int")
    model = language_id.fit(docs.where("doc_id < 100"))
    found = {r["doc_id"]: r for r in language_id.identify(docs, model).collect()}
    assert all(found[i]["lang_pred"] == lang and not found[i]["rejected"] for i, _, lang, _ in rows)
    assert found[500]["lang_pred"] == found[501]["lang_pred"] == "und" and found[501]["rejected"]
    assert language_id.identify(docs, language_id.fit(docs.limit(0))).where("lang_pred != 'und'").count() == 0
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, toxicity.fit(docs, docs.where("doc_id < 100"))).collect()}
    assert all((scores[i] >= 0.3) == bool(toxic) for i, _, _, toxic in rows) and scores[500] < 0.3


def test_resampling_prefers_texts_like_the_target(spark):  # noqa: F811
    rows = [(i, "good words here again " * 5 if i % 2 else "junk noise spam " * 6) for i in range(100)]
    docs = spark.createDataFrame([*rows, (200, None), (201, "")], "doc_id long, text string")
    found = importance_resampling.resample(docs, docs.where("doc_id % 2 = 1 and doc_id < 50"), share=0.4)
    chosen = {r["doc_id"] for r in found.where("selected").collect()}
    assert len(chosen) == 41 and sum(i % 2 for i in chosen if i < 100) > 35


def test_components_with_later_links_equal_those_found_at_once(spark):
    from shopmarts.llm.components import components, joined

    first = spark.createDataFrame([(1, 2), (3, 4), (5, 6), (8, 9)], "a long, b long")
    later = spark.createDataFrame([(2, 3), (7, 5), (10, 11), (1, 4), (12, 12)], "a long, b long")

    def groups(roots):
        found = {}
        for node, root in roots.collect():
            found.setdefault(root, set()).add(node)
        return sorted(map(sorted, found.values()))

    want = [[1, 2, 3, 4], [5, 6, 7], [8, 9], [10, 11]]
    assert groups(components(first.union(later))) == want
    assert groups(joined(joined(None, first), later)) == want
