"""Which tokens of two tokenizers cover the same text, over a whole corpus.

Both tokenizers cut a text; wherever tokens of both end at the same byte, a
group of tokens ends.  Every token of one kind is linked with every one of the
other kind in its group.  For each pair of linked ids there are bitmaps of the
documents that hold it: plane k has the documents whose number of such links
has bit k set.  The planes together, merged by OR, are the documents with the
pair, and their set bits its document count.  With these counts the planes give
each document its scores.

Documents are numbered in blocks.  Only the bytes of a bitmap that are not
zero are kept, so rare pairs take little room.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lifeline.llm.known_words import spans
from lifeline.llm.workspace import Workspace

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
# No token of either kind goes on over a space after a visible character.
CUT = re.compile(r"(?<=\S) (?!\Z)")
SLICE_CHARACTERS = 1 << 20
UNITS_AT_ONCE = 500
KNOWN_UNITS = 1 << 19
BLOCK_DOCS = 1 << 19
BLOCK_LINKS = 1 << 21

COLUMNS = {"block": pa.int64(), "place": pa.int32(), "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(),
           "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string(),
           "pair": pa.int64(), "n_docs": pa.int64(), "planes": pa.binary()}
TABLE = ("block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
         "pair long, n_docs long, planes binary")


def byte_level_spelling(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each id.  A byte-level vocabulary writes a visible Latin-1
    byte as that character, and the others as characters from 256 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    spelled = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        spelled[i] = bytes(byte[c] for c in token)
    return spelled


def piece_spelling(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of each piece, a byte piece as that byte."""
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    if any("▁" in name.lstrip("▁") for name in names):
        raise ValueError("the model has pieces that go on over a space")
    return [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)]


class Vocabulary:
    """How the ids of one tokenizer are spelled."""

    def __init__(self, spelled: list[bytes]):
        self.letters = np.frombuffer(b"".join(spelled), np.uint8)
        self.sizes = np.array([len(s) for s in spelled], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.names = [str(i) for i in range(len(spelled))]

    def spell(self, ids: np.ndarray) -> bytes:
        return self.letters[spans(self.starts[ids], self.sizes[ids])].tobytes()


class Rows:
    """An array that grows at its end without being copied each time."""

    def __init__(self, *width: int):
        self.n, self.room = 0, np.zeros((1 << 16, *width), np.int64)

    def add(self, values: np.ndarray) -> None:
        end = self.n + len(values)
        if end > len(self.room):
            self.room = np.concatenate([self.room[:self.n], np.zeros((end, *self.room.shape[1:]), np.int64)])
        self.room[self.n:end] = values
        self.n = end


class Aligner:
    """Aligned units of text, each tokenized once while there is room."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.of_a, self.of_b = Vocabulary(byte_level_spelling(self.a)), Vocabulary(piece_spelling(self.b))
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        # Tokens of both kinds, groups and links of each unit; a unit that does not spell its text has no tokens.
        self.counts = Rows(4)
        self.starts, self.sizes, self.pairs, self.times = Rows(), Rows(), Rows(), Rows()

    def learn(self, units: set[str]) -> None:
        new = [u for u in units if u not in self.number]
        if len(self.number) + len(new) > KNOWN_UNITS:
            self.forget()
            new = list(units)
        found = []
        # White space at the end of a unit would run into the next one.
        alone = [u for u in new if not u or u[-1].isspace()]
        joined = [u for u in new if u and not u[-1].isspace()]
        for some in [joined[i:i + UNITS_AT_ONCE] for i in range(0, len(joined), UNITS_AT_ONCE)] + [[u] for u in alone]:
            found += self.align(some)
        for unit in chain(joined, alone):
            self.number[unit] = len(self.number)
        for groups, counts, sizes, pairs, times in found:
            self.groups += groups
            self.starts.add(self.pairs.n + np.cumsum(sizes) - sizes)
            for held, more in ((self.counts, counts), (self.sizes, sizes), (self.pairs, pairs), (self.times, times)):
                held.add(more)

    def align(self, units: list[str]) -> list[tuple]:
        """(groups as text, counts, number of pairs, pairs, links of each pair)
        of the units, in one or more parts."""
        raw = [b" " + u.encode() for u in units]
        text = b"".join(raw)
        a = np.array(self.a.encode(text.decode(), add_special_tokens=False).ids, np.int64)
        b = np.array(self.b.encode(text[1:].decode()), np.int64)
        if self.of_a.spell(a) != text or self.of_b.spell(b) != text:
            if len(units) > 1:
                half = len(units) // 2
                return self.align(units[:half]) + self.align(units[half:])
            none = np.zeros(0, np.int64)
            return [([""], np.zeros((1, 4), np.int64), np.zeros(1, np.int64), none, none)]

        ends_a, ends_b = np.cumsum(self.of_a.sizes[a]), np.cumsum(self.of_b.sizes[b])
        ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        unit_of = np.searchsorted(np.cumsum([len(r) for r in raw]), ends)
        to_a, to_b = np.searchsorted(ends_a, ends, "right"), np.searchsorted(ends_b, ends, "right")
        names_a, names_b = ([v.names[i] for i in ids.tolist()] for v, ids in ((self.of_a, a), (self.of_b, b)))
        groups, i, j = [[] for _ in units], 0, 0
        for unit, next_i, next_j in zip(unit_of.tolist(), to_a.tolist(), to_b.tolist(), strict=True):
            groups[unit].append(",".join(names_a[i:next_i]) + "|" + ",".join(names_b[j:next_j]))
            i, j = next_i, next_j

        # A group's links by different ids, so that a long run of one token stays small.
        ids_a, times_a = np.unique((np.searchsorted(ends, ends_a) << 32) + a, return_counts=True)
        ids_b, times_b = np.unique((np.searchsorted(ends, ends_b) << 32) + b, return_counts=True)
        held = np.bincount(ids_b >> 32, minlength=len(ends))
        group = ids_a >> 32
        left = np.repeat(np.arange(len(ids_a)), held[group])
        right = spans((np.cumsum(held) - held)[group], held[group])
        pairs = (ids_a[left] & 0xFFFFFFFF) * len(self.of_b.names) + (ids_b[right] & 0xFFFFFFFF)
        times, unit = times_a[left] * times_b[right], unit_of[group[left]]
        size_a, size_b = np.diff(to_a, prepend=0), np.diff(to_b, prepend=0)
        counts = np.zeros((len(units), 4), np.int64)
        for column, values in enumerate((size_a, size_b, np.ones_like(size_a), size_a * size_b)):
            np.add.at(counts[:, column], unit_of, values)
        return [([";".join(g) for g in groups], counts, np.bincount(unit, minlength=len(units)), pairs, times)]


def pack_planes(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """(pairs, document counts, planes) from the links of a block; a key is
    pair * BLOCK_DOCS + document.

    A plane's byte that is not zero is stored as 32 bits: its place, the number
    of the plane and its value."""
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    keys, times = keys[first], np.add.reduceat(times, first)
    records = []
    for plane in range(int(times.max()).bit_length()):
        held = keys[(times >> plane) & 1 == 1]
        first = np.flatnonzero(np.diff(held >> 3, prepend=-1))
        values = np.bitwise_or.reduceat(1 << (held & 7), first)
        records.append((held[first] >> 3, np.full(len(first), plane), values))
    at, plane, values = (np.concatenate(x) for x in zip(*records, strict=True))
    order = np.argsort(at, kind="stable")
    at, plane, values = at[order], plane[order], values[order]

    # The documents with a pair: all planes merged, then their bits counted.
    byte = np.flatnonzero(np.diff(at, prepend=-1))
    merged = np.bitwise_count(np.bitwise_or.reduceat(values, byte)).astype(np.int64)
    pair_of_byte = at[byte] // (BLOCK_DOCS >> 3)
    first = np.flatnonzero(np.diff(pair_of_byte, prepend=-1))
    n_docs = np.add.reduceat(merged, first)

    words = ((at % (BLOCK_DOCS >> 3) << 16) + (plane << 8) + values).astype("<u4").tobytes()
    cuts = (4 * np.append(byte[first], len(at))).tolist()
    return pair_of_byte[first], n_docs, [words[i:j] for i, j in zip(cuts[:-1], cuts[1:], strict=True)]


def unpack_planes(planes: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, document, links) for each set bit of all planes."""
    rows = planes.to_pylist()
    words = np.frombuffer(b"".join(rows), "<u4").astype(np.int64)
    row = np.repeat(np.arange(len(rows)), [len(r) // 4 for r in rows])
    found = []
    for bit in range(8):
        held = words >> bit & 1 == 1
        found.append((row[held], (words[held] >> 16) * 8 + bit, 1 << (words[held] >> 8 & 0xFF)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def text_slices(text: str) -> Iterator[list[str]]:
    """The units of a text, some at a time, so that a very long text never
    lies in memory as single words."""
    start = 0
    while start < len(text):
        end = CUT.search(text, start + SLICE_CHARACTERS)
        stop = end.start() if end else len(text)
        yield CUT.split(text[start:stop]) if stop == len(text) else re.split(r"(?<=\S) ", text[start:stop])
        start = stop + 1


def unit_slices(texts: pa.Array) -> Iterator[list[tuple[int, bool, list[str]]]]:
    """(row, whether its text ends here, units), for about as many characters
    as a slice has at a time."""
    some, size = [], 0
    for row, text in enumerate(texts.to_pylist()):
        for units in text_slices(text or ""):
            some.append((row, False, units))
            size += min(len(text), SLICE_CHARACTERS)
            if size >= SLICE_CHARACTERS:
                yield some
                some, size = [], 0
        some.append((row, True, []))
    yield some


class AlignedText:
    """What is known of a text so far."""

    def __init__(self):
        self.digest, self.counts, self.whole, self.links = hashlib.sha256(), np.zeros(4, np.int64), True, []

    def add(self, aligner: Aligner, units: list[str]) -> None:
        if not units or not self.whole:
            return
        numbers = list(map(aligner.number.__getitem__, units))
        unit, times = np.unique(numbers, return_counts=True)
        counts, sizes = aligner.counts.room[unit], aligner.sizes.room[unit]
        self.whole = bool(counts[:, 0].all())
        if self.counts[0]:
            self.digest.update(b";")
        self.digest.update(";".join(map(aligner.groups.__getitem__, numbers)).encode())
        self.counts += times @ counts
        at = spans(aligner.starts.room[unit], sizes)
        self.links.append((aligner.pairs.room[at], aligner.times.room[at] * np.repeat(times, sizes)))


def _batch(columns: dict) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[name], kind) if name in columns else pa.nulls(n, kind) for name, kind in COLUMNS.items()],
        names=list(COLUMNS))


def _align_partition(batches: Iterator[pa.RecordBatch], byte_level: str, pieces: bytes) -> Iterator[pa.RecordBatch]:
    """Rows of documents, and after each block the rows of its pairs."""
    aligner = Aligner(byte_level, pieces)
    block, place, held, links, text = TaskContext.get().partitionId() << 32, 0, 0, [], None

    def close():
        keys, times = (np.concatenate(x) for x in zip(*links, strict=True))
        pairs, n_docs, planes = pack_planes(keys, times)
        for i in range(0, len(pairs), 1 << 16):
            some = slice(i, i + (1 << 16))
            yield _batch({"block": np.full(len(pairs[some]), block), "pair": pairs[some], "n_docs": n_docs[some],
                          "planes": planes[some]})

    for batch in batches:
        doc_ids, rows = batch.column("doc_id").to_pylist(), []
        for some in unit_slices(batch.column("text")):
            aligner.learn(set(chain.from_iterable(units for _, _, units in some)))
            for row, is_last, units in some:
                text = text or AlignedText()
                text.add(aligner, units)
                if not is_last:
                    continue
                if text.whole and text.links:
                    links += [(pairs * BLOCK_DOCS + place, times) for pairs, times in text.links]
                    held += sum(len(pairs) for pairs, _ in text.links)
                    rows.append((place, doc_ids[row], *text.counts.tolist(), text.digest.hexdigest()))
                else:
                    rows.append((place, doc_ids[row], 0, 0, 0, 0, ""))
                text, place = None, place + 1
                if held >= BLOCK_LINKS or place == BLOCK_DOCS:
                    yield _document_rows(block, rows)
                    if links:
                        yield from close()
                    block, place, held, links, rows = block + 1, 0, 0, [], []
        if rows:
            yield _document_rows(block, rows)
    if links:
        yield from close()


def _document_rows(block: int, rows: list[tuple]) -> pa.RecordBatch:
    names = ("place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    return _batch({"block": [block] * len(rows)} | dict(zip(names, zip(*rows, strict=True), strict=True)))


def _block_scores(key: tuple, table: pa.Table) -> pa.Table:
    """Add up the counts of a block's pairs for each of its documents."""
    row, place, links = unpack_planes(table["planes"])
    counts, best = table["in_docs"].to_numpy(), table["best"].to_numpy()
    count_sum, n_best = np.zeros((2, place.max() + 1), np.int64)
    np.add.at(count_sum, place, links * counts[row])
    np.add.at(n_best, place, links * best[row])
    held = np.flatnonzero(count_sum)
    return pa.table({"block": pa.array(np.full(len(held), key[0].as_py())), "place": pa.array(held, pa.int32()),
                     "n_best": n_best[held], "count_sum": count_sum[held]})


def align_tokenizers(docs: DataFrame, byte_level_path: str | None = None,
                     pieces_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(documents, pairs) for ``docs`` (doc_id, text; other columns are ignored).

    ``pairs`` has each pair of linked ids (``a``, ``b``) with ``in_docs``, the
    documents that hold it, and ``best``: whether no other id is linked with ``a``
    in more documents.  ``documents`` has for every row the number of tokens of both kinds,
    groups and links, ``n_best`` links that are best, ``count_sum`` of in_docs over
    its links, and a digest of its groups.

    NULL and empty texts have no tokens, and neither has a text that one of the
    tokenizers does not spell exactly with a space before it.  Repeated rows count
    each.  The tokenizer files are by default those in the folder that
    TOKENIZER_DIR names; the driver reads them.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level_path or os.path.join(folder, BYTE_LEVEL), encoding="utf-8") as file:
        byte_level = file.read()
    with open(pieces_path or os.path.join(folder, PIECES), "rb") as file:
        pieces = file.read()
    n_pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces).get_piece_size()

    work = Workspace(docs.sparkSession, "token-alignment")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    table = work.save(texts.mapInArrow(lambda batches: _align_partition(batches, byte_level, pieces), TABLE), "blocks")
    planes = table.where("pair IS NOT NULL").select("block", "pair", "n_docs", "planes")

    counts = work.save(planes.groupBy("pair").agg(F.sum("n_docs").alias("in_docs"))
                       .select("pair", F.expr(f"pair div {n_pieces}").alias("a"), "in_docs"), "counts")
    highest = counts.groupBy("a").agg(F.max("in_docs").alias("highest"))
    pairs = work.save(counts.join(highest, "a").select(
        "pair", "a", F.expr(f"pair % {n_pieces}").alias("b"), "in_docs",
        (F.col("in_docs") == F.col("highest")).alias("best")), "pairs")

    scores = planes.join(pairs.select("pair", "in_docs", F.col("best").cast("long").alias("best")), "pair") \
        .select("block", "planes", "in_docs", "best") \
        .groupBy("block").applyInArrow(_block_scores, "block long, place int, n_best long, count_sum long")
    documents = table.where("place IS NOT NULL").join(scores, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
    documents = work.save(documents, "documents")
    work.keep_only("documents", "pairs")
    return documents, pairs.select("a", "b", "in_docs", "best")


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token alignment of the whole ``documents`` table."""
    return align_tokenizers(spark.read.parquet(f"{base_dir}/documents.parquet"))[0]
