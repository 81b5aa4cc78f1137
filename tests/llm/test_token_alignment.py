"""Token alignment against whole texts tokenized one by one."""

import collections
import hashlib
import os
import random

import sentencepiece
from tokenizers import Tokenizer

from lifeline.llm import token_alignment

DOCS = "doc_id long, text string, block long, pair long, place int"


def made_up_texts():
    pick = random.Random(4)
    words = ["Straße", "running", "the", "x=1;", "日本語", "foo\n", "\n\nbar", "don't", " ", "", "a b", "　", "1234567",
             "“quoted”", "<|endoftext|>", "</s>", "<0x41>", "=" * 40, "\x00", "\t", "ﬁn", "😀😀", "é"]
    texts = [" ".join(pick.choice(words) for _ in range(pick.randrange(1, 60))) for _ in range(80)]
    return texts + [None, "", " ", "  ", " a", "a ", "a  ", "a \n b", "the ▁ the", "▁", "a" * 3000, texts[0],
                    " ".join(pick.choice(words) for _ in range(20_000))]


def tokens_one_by_one(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    a_bytes, b_bytes = token_alignment.byte_level_spelling(a_model), token_alignment.piece_spelling(b_model)
    all_groups = []
    for text in texts:
        groups, whole = [], (" " + (text or "")).encode()
        a, b = a_model.encode(whole.decode(), add_special_tokens=False).ids, b_model.encode(text or "")
        if text and b"".join(a_bytes[i] for i in a) == whole == b"".join(b_bytes[i] for i in b):
            held, end_a, end_b = ([], []), 0, 0
            while a or b:
                if end_a <= end_b:
                    held[0].append(a.pop(0))
                    end_a += len(a_bytes[held[0][-1]])
                else:
                    held[1].append(b.pop(0))
                    end_b += len(b_bytes[held[1][-1]])
                if end_a == end_b:
                    groups.append(held)
                    held = ([], [])
        all_groups.append(groups)
    links = [[(x, y) for g in groups for x in g[0] for y in g[1]] for groups in all_groups]
    counts = collections.Counter(pair for doc in links for pair in set(doc))
    best = collections.defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    rows = []
    for groups, doc in zip(all_groups, links, strict=True):
        text = ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups)
        rows.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(doc),
                     sum(counts[p] == best[p[0]] for p in doc), sum(counts[p] for p in doc),
                     hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return rows, {(*p, n, n == best[p[0]]) for p, n in counts.items()}


def test_alignment_equals_texts_one_by_one(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1, 1, 1) for i, t in enumerate(texts)], DOCS).repartition(3)
    documents, pairs = token_alignment.align_tokenizers(docs)
    rows, counts = tokens_one_by_one(texts)
    assert {r.doc_id: tuple(r)[1:] for r in documents.collect()} == dict(enumerate(rows))
    assert {tuple(r) for r in pairs.collect()} == counts


def test_empty_table_and_rows_without_id(spark):
    documents, pairs = token_alignment.align_tokenizers(spark.createDataFrame([], DOCS))
    assert documents.count() == pairs.count() == 0
    same = [(None, "one two", 1, 1, 1)] * 3
    documents, pairs = token_alignment.align_tokenizers(spark.createDataFrame(same, DOCS))
    assert [r.doc_id for r in documents.collect()] == [None] * 3
    assert {r.in_docs for r in pairs.collect()} == {3}


def test_long_texts_in_slices():
    text = "".join(random.Random(1).choice(["ab ", "  ", "c\n ", "d"]) for _ in range(500)) + " "
    size, token_alignment.SLICE_CHARACTERS = token_alignment.SLICE_CHARACTERS, 7
    try:
        assert [u for units in token_alignment.text_slices(text) for u in units] == token_alignment.CUT.split(text)
    finally:
        token_alignment.SLICE_CHARACTERS = size


def test_planes_hold_all_links():
    pick = random.Random(6)
    links = collections.Counter({(pick.randrange(9), pick.randrange(300)): pick.randrange(1, 600) for _ in range(900)})
    import numpy as np
    import pyarrow as pa
    keys = np.array([p * token_alignment.BLOCK_DOCS + d for p, d in links])
    pairs, n_docs, planes = token_alignment.pack_planes(np.repeat(keys, 2), np.repeat(np.array(list(links.values())), 2))
    assert dict(zip(pairs.tolist(), n_docs.tolist())) == collections.Counter(p for p, _ in links)
    got = collections.Counter()
    for row, doc, n in zip(*token_alignment.unpack_planes(pa.chunked_array([pa.array(planes)]))):
        got[int(pairs[row]), int(doc)] += int(n)
    assert got == {k: 2 * n for k, n in links.items()}
