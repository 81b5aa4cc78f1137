"""Each corpus operator against a brute-force version, an exact round trip or
held-out accuracy, on small rows that the tests build."""

import collections
import hashlib
import math
import os
import random
import zlib

import duckdb
import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lifeline.llm import (
    chat_format, exact_dedup, language_id, mixing, neighbour_graph, repeated_spans, shingle_join, subwords,
    token_files,
)
from lifeline.llm.workspace import Workspace

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for columns of their own.
CLASHING = ("key", "node", "row_id", "copy", "bucket", "score", "place")


def made_up_texts():
    """Invented texts: near and exact copies, odd white space, other scripts."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [pick.choice(words) for _ in range(150)]
    texts = [" ".join(base), " ".join(base).upper(), "\t".join(base)]
    for changes in (1, 2, 3, 5, 8):
        near = list(base)
        for _ in range(changes):
            near[pick.randrange(150)] = pick.choice(words)
        texts.append(" ".join(near))
    texts += [None, "", " \n\t ", "one two", "One  two", "one two three", "naïve café 日本語 😀 ▁ <s>", "a" * 900, "a" * 900]
    texts += [" ".join(pick.choice(words) for _ in range(pick.randrange(1, 90))) for _ in range(40)]
    return texts


def documents(spark, texts):
    rows = [(i, t, ("en", "de", None)[i % 3], ("a", "b", None)[i % 3], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return documents(spark, texts)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def near_duplicate_components(texts):
    """(set size, component) of each text, from all pairs."""
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [(a, b) for b, y in enumerate(sets) for a, x in enumerate(sets[:b])
             if x and 100 * len(x & y) >= 80 * len(x | y)]
    component = list(range(len(sets)))
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return {i: (len(s), component[i]) for i, s in enumerate(sets)}


def test_near_duplicates_equal_brute_force(docs, texts):
    found = by_id(shingle_join.near_duplicates(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == near_duplicate_components(texts)


@pytest.mark.parametrize("crowd", [1, 8])
def test_near_duplicates_of_long_and_crowded_texts_equal_brute_force(spark, crowd):
    """Invented texts: long ones, many variants about as far apart as the threshold, and a passage that many quote."""
    pick = random.Random(11)
    words = lambda n: [f"w{pick.randrange(5000)}" for _ in range(n)]

    def changed(text, changes):
        text = list(text)
        for at in pick.sample(range(len(text)), changes):
            text[at] = f"new{pick.randrange(10 ** 6)}"
        return " ".join(text)

    texts = []
    for size, copies in ((4000, 12), (300, 60), (90, 30)):
        base = words(size)
        texts += [changed(base, pick.randrange(size // 80, size // 28)) for _ in range(copies)]
    passage = words(120)
    texts += [" ".join(words(pick.randrange(10, 60)) + passage + words(pick.randrange(10, 60))) for _ in range(40)]
    pick.shuffle(texts)
    expected = near_duplicate_components(texts)
    assert 20 < len({c for _, c in expected.values()}) < len(texts) - 20
    found = by_id(shingle_join.near_duplicates(documents(spark, texts), crowd=crowd))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == expected


@pytest.mark.parametrize("capacity", [2, 1 << 20])
def test_exact_duplicates_equal_sql(docs, texts, capacity):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", list(enumerate(texts)))
    found = exact_dedup.exact_duplicates(docs, capacity).collect()
    assert sorted(map(tuple, found)) == sorted(con.execute(exact_dedup.EXACT_DUPLICATES_SQL).fetchall())


def test_repeated_spans_equal_brute_force(docs, texts):
    length, data = 25, [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    found = by_id(repeated_spans.remove_repeated_spans(docs, length))
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for p in range(len(d) - length + 1):
            if seen[d[p:p + length]] > 1:
                gone[p:p + length] = True
        kept = bytes(b for b, g in zip(d, gone, strict=False) if not g)
        runs = int((gone[:-1] & ~np.concatenate([[False], gone[:-1]])[:-1]).sum())
        assert tuple(found[i]) == (i, len(d), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(),
                                   kept.decode(errors="ignore"))


def test_mixing_meets_weights_and_repeats_itself(spark):
    rows = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"),
        F.when(F.col("id") % 6 == 0, "small").otherwise("large").alias("source"), F.lit(1).alias("copy"))
    weights = spark.createDataFrame([("small", 1.0), ("large", 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(rows, weights, seed=3)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["small"] == pytest.approx(3000, rel=0.1) and counts["large"] == pytest.approx(3000, rel=0.1)
    assert mixed.columns == rows.columns
    again = mixing.mix_sources(rows.repartition(7), weights, seed=3)
    assert mixed.exceptAll(again).isEmpty() and again.exceptAll(mixed).isEmpty()


def test_every_speaker_gets_a_dialogue(spark):
    # Made-up chat turns.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"),
            (1, 3, None, None), (2, 0, "system", "alone"), (None, 0, "ann", "x"), (None, 0, "ann", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat_format.speaker_dialogues(turns.withColumn("speaker", F.lit("clash")), turns_per_row=100).collect()
    assert sorted((r["conv_id"] or 0, r["speaker"], r["n_turns"]) for r in found) == [
        (0, "ann", 1), (0, "ann", 1), (1, "ann", 4), (1, "bob", 4), (1, "unknown", 4)]
    bob = next(r for r in found if r["speaker"] == "bob")["segments"]
    assert [s["text"] for s in bob if s["learned"]] == ["Hello<|im_end|>"]
    assert "".join(s["text"] for s in bob).startswith(
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi<|im_end|>\n<|im_start|>assistant\nHello")
    parts = chat_format.speaker_dialogues(turns, turns_per_row=2).where("speaker = 'bob'")
    assert sorted((r["part"], r["n_turns"]) for r in parts.collect()) == [(0, 2), (1, 2)]


def test_token_files_give_the_library_ids(spark, docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    files = token_files.write_token_files(docs, Workspace(spark, "test-token-files"))
    found, start = by_id(token_files.token_index(files)), 0
    for i, t in enumerate(texts):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, token_files.END_ID]
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    ids = np.arange(200_000) % 49_000
    assert (token_files.unpack(token_files.pack(ids)) == ids).all()


def test_subwords_restore_texts_and_equal_the_library_without_dropout(docs, texts):
    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL))
    plain, varied, other = (by_id(subwords.encode_subwords(docs, dropout=p, seed=s)) for p, s in ((0, 0), (0.3, 0), (0.3, 1)))
    for i, t in enumerate(texts):
        assert plain[i]["restored"] and varied[i]["restored"]
        if "▁" not in (t or ""):  # the library takes this sign for a space
            assert plain[i]["token_ids"] == library.encode(t or "")
    assert any(varied[i]["token_ids"] != plain[i]["token_ids"] for i in varied)
    assert any(varied[i]["token_ids"] != other[i]["token_ids"] for i in varied)


def test_a_word_is_cut_anew_each_time(spark):
    docs = documents(spark, [" ".join(["international"] * 200)] * 2)
    first, second = (r["token_ids"] for r in subwords.encode_subwords(docs, dropout=0.3).orderBy("doc_id").collect())
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL))
    cuts, word = set(), []
    for piece in map(library.id_to_piece, first):
        if piece.startswith("▁") and word:
            cuts.add(tuple(word))
            word = []
        word.append(piece)
    assert len(cuts) > 4 and first != second


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(1200, 12)).astype(np.float32)
    vectors[700:760] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5100, [0.0] * 12), (5200, [float("nan")] + [1.0] * 11), (5300, [None] + [1.0] * 11)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("node", F.lit(1))
    found = collections.defaultdict(list)
    for r in neighbour_graph.nearest_neighbours(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 1200, 100))
    hits = 0
    for q, near in found.items():
        apart = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(axis=1))
        apart[q] = np.inf
        hits += len({i for i, _ in near} & set(np.lexsort((np.arange(1200), apart))[:10].tolist()))
        assert [s for _, s in near] == pytest.approx([apart[i] for i, _ in near])
    assert hits >= 0.9 * 10 * len(found)


def test_languages_of_held_out_texts(spark, docs):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = language_id.identify_languages(table).where("held_out").join(table, "doc_id")
    right, rejected = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count_if("rejected")).first()
    assert right > 0.95 and rejected == 0
    odd = by_id(language_id.identify_languages(docs))
    assert all(odd[i]["lang_pred"] == "und" and odd[i]["rejected"] for i in (8, 9, 10))


def test_noise_and_unlearned_languages_are_rejected(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    pick = random.Random(4)
    # Made-up texts: a single letter, random letters, Finnish and Turkish.
    odd = ["x", "".join(pick.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=1500)),
           "Aamulla lapset kävelivät metsän läpi kouluun ja juttelivat keskenään kesän lomasta. Järven rannalla "
           "istui vanha mies, joka kertoi heille tarinoita talvesta, lumesta ja pitkistä hiihtoretkistä pohjoisessa.",
           "Sabahleyin çocuklar ormanın içinden okula yürüdüler ve yaz tatili hakkında konuştular. Gölün kıyısında "
           "yaşlı bir adam oturuyordu; onlara kıştan, kardan ve kuzeydeki uzun yolculuklardan hikâyeler anlattı."]
    rows = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(odd)], "doc_id long, text string, lang string")
    found = language_id.identify_languages(table.union(rows)).where("doc_id < 0 or held_out")
    assert found.where("doc_id < 0 and not rejected").isEmpty()
    assert found.where("doc_id >= 0 and rejected").isEmpty()


def test_empty_vectors_turns_and_token_files(spark):
    assert neighbour_graph.nearest_neighbours(
        spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
    assert chat_format.speaker_dialogues(
        spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    files = token_files.write_token_files(documents(spark, ["x"]).where("doc_id < 0"), Workspace(spark, "test-empty"))
    assert token_files.token_index(files).count() == 0


def test_pipeline_keeps_one_document_of_each_group(spark, texts, tmp_path):
    # Very short made-up texts may be told apart by no model, so only copies are looked at.
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    first = corpus_pipeline.drop_exact_copies(spark, docs, str(tmp_path))
    second = corpus_pipeline.drop_near_copies(spark, first, str(tmp_path))
    assert docs.columns == first.columns == second.columns
    # Five changed words of 150 alter up to 25 shingles, which is below the threshold.
    assert {r[0] for r in second.select("doc_id").where("doc_id < 8").collect()} == {0, 6, 7}
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.where("not restored").isEmpty()
