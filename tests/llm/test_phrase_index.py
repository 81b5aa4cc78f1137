"""Benchmark passages in documents, against a search word by word."""

import random
import re

from lifeline.llm import phrase_index
from lifeline.llm.workspace import Workspace

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, term string, pos int, phrase string"
ITEMS = "item_id long, text string, doc long"


def split(text):
    return WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def overlap_word_by_word(text, items, length):
    words, hit, found = split(text), set(), set()
    for item_id, item in items:
        item = split(item)
        for i in range(max(1, len(item) - length + 1) if item else 0):
            phrase = item[i:i + length]
            for at in range(len(words) - len(phrase) + 1):
                if words[at:at + len(phrase)] == phrase:
                    hit |= set(range(at, at + len(phrase)))
                    found |= {str(item_id)} if item_id is not None else set()
    return len(words), len(hit), sorted(found)


def made_up_rows():
    """Invented texts of few different words, so that phrases repeat and overlap."""
    pick = random.Random(3)
    words = ["the", "of", "Überfluß", "x1", "日本", "end", "a"]
    text = lambda n: " ".join(pick.choice(words) for _ in range(n))
    items = [(i, text(pick.randrange(1, 9)), 1) for i in range(12)]
    items += [(20, None, 1), (21, " .. ", 1), (22, "THE", 1), (22, "of of", 1), (None, "a a a", 1), (3, items[3][1], 1)]
    docs = [(i, text(pick.randrange(1, 60)), "t", 1, "p") for i in range(40)]
    docs += [(50, None, "t", 1, "p"), (51, "", "t", 1, "p"), (52, "--", "t", 1, "p"), (7, "the-the", "t", 1, "p"),
             (None, "THE,of.A", "t", 1, "p"), (60, "never seen", "t", 1, "p"), (61, text(20_000), "t", 1, "p")]
    return docs, items


def test_overlap_equals_search_word_by_word(spark):
    docs, items = made_up_rows()
    got = phrase_index.benchmark_overlap(spark.createDataFrame(docs, DOCS).repartition(3),
                                         spark.createDataFrame(items, ITEMS), length=4).collect()
    want = [(doc[0], *overlap_word_by_word(doc[1], [i[:2] for i in items], 4)) for doc in docs]
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got], key=key) == sorted(want, key=key)
    assert all(r.n_hit == sum(s.end - s.start for s in r.spans) for r in got)


def test_empty_tables(spark):
    docs, items = made_up_rows()
    none = phrase_index.benchmark_overlap(spark.createDataFrame([], DOCS), spark.createDataFrame(items, ITEMS))
    assert none.count() == 0
    clean = phrase_index.benchmark_overlap(spark.createDataFrame(docs, DOCS), spark.createDataFrame([], ITEMS))
    assert clean.where("n_hit = 0 AND size(items) = 0").count() == len(docs)


def test_near_matches_equal_search_of_all_stretches(spark):
    docs, _ = made_up_rows()
    docs = [d for d in docs if d[0] is not None and len(d[1] or "") < 5000]
    work = Workspace(spark, "near-test")
    index = phrase_index.build_index(spark.createDataFrame(docs, DOCS), work)
    phrases = ["end x1 日本", "a of a", "überfluß"]
    found = phrase_index.find_near(index, spark.createDataFrame([(p,) for p in phrases], "phrase string"), 6, work)
    ids = {r.doc: r.doc_id for r in phrase_index.indexed_documents(index).collect()}
    got = {(r.phrase, ids[r.doc]) for r in found.collect()}
    want = {(p, doc[0]) for doc in docs for p in phrases for at in range(len(split(doc[1])))
            if set(p.split()) <= set(split(doc[1])[at:at + 6])}
    assert got == want
    texts = {doc[0]: split(doc[1]) for doc in docs if doc[0] != 7}
    for r in found.collect():
        if ids[r.doc] != 7:
            assert set(r.phrase.split()) <= set(texts[ids[r.doc]][r.start:r.end + 1]) and r.end - r.start < 6
