"""SentencePiece encoding with seeded merge dropout, and lossless decoding.

A BPE model merges neighbouring symbols, best piece first.  With dropout some
candidate merges are skipped, so a word is cut in varied ways, which makes a
trained model sturdier.  Here a keyed hash of the candidate decides whether it
is skipped: the same seed gives the same cut on any machine and on any rerun.
The key is the document and the word's place in it, so a word is cut anew each
time it occurs.
Characters that the model lacks become byte pieces, so decoding restores every
text exactly.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeline.llm.hashing import BASE, BASE_INVERSE, mix, powers
from lifeline.llm.known_words import KnownWords, spans

MODEL = "piece_bpe_32k.model"
DROPOUT = 0.1
# Each character takes about 80 bytes while its text is encoded.
CHUNK_CHARACTERS = 1 << 18
SPACE = "▁"
NO_MERGE = np.int32(2**31 - 1)
SLOTS = 1 << 20


class PieceTables:
    """A model's pieces as arrays, which are small and go to every task."""

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = lambda i: pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i)
        size = pieces.get_piece_size()
        plain = {pieces.id_to_piece(i): i for i in range(size) if not (special(i) or pieces.is_byte(i))}
        byte_ids = {int(pieces.id_to_piece(i)[3:5], 16): i for i in range(size) if pieces.is_byte(i)}
        if len(byte_ids) != 256:
            raise ValueError("the model has no byte pieces, so it cannot restore every text")
        self.byte_ids = np.array([byte_ids[b] for b in range(256)], np.int32)
        single = {p.replace(SPACE, " "): i for p, i in plain.items() if len(p) == 1}
        self.characters = np.array([ord(c) for c in single], np.int64)
        self.character_ids = np.array(list(single.values()), np.int32)

        best_first = sorted(plain, key=lambda p: (-pieces.get_score(plain[p]), plain[p]))
        self.merged = np.array([plain[p] for p in best_first], np.int32)
        pairs = {(plain[p[:i]] << 32) + plain[p[i:]]: rank for rank, p in enumerate(best_first)
                 for i in range(1, len(p)) if p[:i] in plain and p[i:] in plain}
        self.pairs = np.array(list(pairs), np.int64)
        self.ranks = np.array(list(pairs.values()), np.int32)

        spelled = [b""] * size
        for piece, i in plain.items():
            spelled[i] = piece.replace(SPACE, " ").encode()
        for value, i in byte_ids.items():
            spelled[i] = bytes([value])
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelling_ends = np.cumsum([0, *map(len, spelled)])

    def prepare(self) -> None:
        """Build the lookups by character and by pair, once in each task.

        A pair lies in the first free slot from its hash on."""
        self.slots = np.full(SLOTS + 64, -1, np.int64)
        self.slot_ranks = np.full(SLOTS + 64, NO_MERGE)
        left, step = np.arange(len(self.pairs)), 0
        while len(left):
            at = self.slot(self.pairs[left]) + step
            free = self.slots[at] == -1
            self.slots[at[free]] = self.pairs[left[free]]
            won = self.slots[at] == self.pairs[left]
            self.slot_ranks[at[won]] = self.ranks[left[won]]
            left, step = left[~won], step + 1
        self.steps = step
        self.by_character = -1 - np.arange(0x110000, dtype=np.int32)
        self.by_character[self.characters] = self.character_ids

    @staticmethod
    def slot(pairs: np.ndarray) -> np.ndarray:
        return (pairs * 0x2545F4914F6CDD1D >> 40) & (SLOTS - 1)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = (left.astype(np.int64) << 32) + right
        at = self.slot(wanted)
        ranks = np.where(self.slots[at] == wanted, self.slot_ranks[at], NO_MERGE)
        open_ = np.flatnonzero((ranks == NO_MERGE) & (self.slots[at] != -1))
        for step in range(1, self.steps):
            if not len(open_):
                break
            near = at[open_] + step
            same = self.slots[near] == wanted[open_]
            ranks[open_[same]] = self.slot_ranks[near[same]]
            open_ = open_[~same & (self.slots[near] != -1)]
        return ranks


def merge_words(tables: PieceTables, symbols: np.ndarray, word: np.ndarray, place: np.ndarray,
                keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """(word, piece) after all merges; each pass takes every word's best one.

    ``word`` numbers the word of each symbol, ``place`` its first character."""
    limit = np.uint64(int(dropout * 2.0**64)) if dropout else None

    def candidates(at: np.ndarray) -> np.ndarray:
        """Ranks of the merges of symbols ``at`` with their right neighbours."""
        ranks = np.full(len(at), NO_MERGE)
        inner = np.flatnonzero(at < len(symbols) - 1)
        inner = inner[word[at[inner]] == word[at[inner] + 1]]
        i = at[inner]
        ranks[inner] = tables.rank(symbols[i], symbols[i + 1])
        if limit is not None:
            inner = inner[ranks[inner] != NO_MERGE]
            i = at[inner]
            draw = mix(keys[word[i]] + (place[i].astype(np.uint64) << np.uint64(32)) + ranks[inner].astype(np.uint64))
            ranks[inner[draw < limit]] = NO_MERGE
        return ranks

    done = []
    ranks = candidates(np.arange(len(symbols)))
    while len(symbols):
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        best = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(word))))
        ended = best == NO_MERGE
        if ended.any():
            done.append((word[ended], symbols[ended]))
            symbols, word, place, ranks, best = (x[~ended] for x in (symbols, word, place, ranks, best))
        hits = np.flatnonzero(ranks == best)
        if not len(hits):
            continue
        # In a run such as "aaaa" every second merge is free to happen.
        run = np.concatenate([[True], np.diff(hits) > 1])
        start = np.maximum.accumulate(np.where(run, np.arange(len(hits)), 0))
        hits = hits[(np.arange(len(hits)) - start) % 2 == 0]
        symbols[hits] = tables.merged[ranks[hits]]
        stay = np.ones(len(symbols), bool)
        stay[hits + 1] = False
        hits -= np.arange(len(hits))
        symbols, word, place, ranks = (x[stay] for x in (symbols, word, place, ranks))
        changed = np.zeros(len(symbols), bool)
        changed[hits] = changed[np.maximum(hits - 1, 0)] = True
        changed = np.flatnonzero(changed)
        ranks[changed] = candidates(changed)
    if not done:
        return word, symbols
    word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
    order = np.argsort(word, kind="stable")
    return word[order], symbols[order]


def spell_unknown(tables: PieceTables, word: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace each character that the model lacks by its UTF-8 byte pieces."""
    code = -1 - pieces.astype(np.int64)
    size = np.where(code < 0, 1, 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000))
    turn = spans(np.zeros(len(size), np.int64), size)
    word, pieces, code, size = (np.repeat(x, size) for x in (word, pieces, code, size))
    bits = np.maximum(code, 0) >> (6 * (size - 1 - turn))
    lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[size]
    value = np.where(turn == 0, lead | bits, 0x80 | (bits & 0x3F)) & 0xFF
    return word, np.where(code < 0, pieces, tables.byte_ids[value])


def encode(tables: PieceTables, texts: list[str], draws: np.ndarray, dropout: float,
           known: KnownWords) -> tuple[np.ndarray, np.ndarray]:
    """(ids, offsets) of texts; ``draws`` holds a number per text that varies
    the skipped merges.  As in SentencePiece, a space goes before each text."""
    code = np.frombuffer("".join(" " + t for t in texts if t).encode("utf-32-le"), np.uint32).astype(np.int64)
    ends = np.cumsum([len(t) + 1 if t else 0 for t in texts])
    if not len(code):
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    opens = code == 0x20
    opens[1:] &= code[:-1] != 0x20
    opens[ends[ends < len(code)]] = True
    starts = np.flatnonzero(opens)
    lengths = np.diff(np.append(starts, len(code)))
    if dropout:
        text = np.searchsorted(ends, starts, "right")
        keys = mix(draws[text] + (starts - np.concatenate([[0], ends])[text]).astype(np.uint64))
        word, pieces = merge_words(tables, tables.by_character[code], np.repeat(np.arange(len(starts)), lengths),
                                   spans(np.zeros(len(starts), np.int64), lengths), keys, dropout)
        word, ids = spell_unknown(tables, word, pieces)
        so_far = np.concatenate([[0], np.cumsum(np.bincount(word, minlength=len(starts)))])
        return ids.astype(np.int32), so_far[np.searchsorted(starts, np.concatenate([[0], ends]))]

    # Without skipped merges a word is always cut alike.
    sums = np.zeros(len(code) + 1, np.uint64)
    np.cumsum((code.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(code)), out=sums[1:])
    keys = mix((sums[starts + lengths] - sums[starts]) * powers(BASE_INVERSE, len(code))[starts])

    keys, at, which = np.unique(keys, return_index=True, return_inverse=True)
    known.make_room(len(keys))
    new = known.missing(keys)
    at = at[new]
    places = spans(np.zeros(len(at), np.int64), lengths[at])
    word, pieces = merge_words(tables, tables.by_character[code[spans(starts[at], lengths[at])]],
                               np.repeat(np.arange(len(at)), lengths[at]), places, keys[new], 0)
    word, pieces = spell_unknown(tables, word, pieces)
    known.add(keys[new], np.bincount(word, minlength=len(at)), pieces)
    sizes, ids = known.of(keys, which)
    so_far = np.concatenate([[0], np.cumsum(sizes)])
    return ids, so_far[np.searchsorted(starts, np.concatenate([[0], ends]))]


def decode(tables: PieceTables, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """The UTF-8 text of each id list."""
    starts = tables.spelling_ends[ids]
    sizes = tables.spelling_ends[ids + 1] - starts
    letters = tables.spelling[spans(starts, sizes)].tobytes()
    ends = np.concatenate([[0], np.cumsum(sizes)])[offsets]
    return [letters[a + 1:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def text_groups(texts: list[str], limit: int = CHUNK_CHARACTERS) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` characters; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def encode_subwords(docs: DataFrame, model_path: str | None = None, dropout: float = DROPOUT,
                    seed: int = 0) -> DataFrame:
    """Every row of ``docs`` (doc_id, text; other columns are ignored) with
    ``token_ids``, ``n_tokens`` and ``restored``: whether decoding the ids gives the
    text again.

    NULL and empty texts have no ids.  Repeated rows get equal ids.  The model
    file, by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR
    names, is read once, by the driver."""
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        tables = PieceTables(file.read())

    def run(batches):
        tables.prepare()
        known = KnownWords()
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            draws = mix(batch.column("draw").to_numpy().view(np.uint64) + mix(np.array([seed + 1]).astype(np.uint64)))
            for start, end in text_groups(texts):
                ids, offsets = encode(tables, texts[start:end], draws[start:end], dropout, known)
                restored = [a == b.encode() for a, b in zip(decode(tables, ids, offsets), texts[start:end], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[start:end], pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
                     pa.array(np.diff(offsets)), pa.array(restored)],
                    names=["doc_id", "token_ids", "n_tokens", "restored"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.withColumn("draw", F.xxhash64("doc_id")).mapInArrow(
        run, "doc_id long, token_ids array<int>, n_tokens long, restored boolean")


def subword_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``documents`` table as subword ids."""
    return encode_subwords(spark.read.parquet(f"{base_dir}/documents.parquet"))
