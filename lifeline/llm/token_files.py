"""Token ids of a corpus in compressed byte planes, with a chunk index.

Documents are tokenized in ascending doc_id order.  Their ids go into blocks
of a fixed number of ids.  A block's bytes are transposed, so that all lowest
bytes come first, then the next ones, and each such plane is compressed with
zstandard.  The mostly empty upper planes then take no room.  A row of the
files is a chunk of whole documents with its planes and an index of them.  So a
chunk can be read alone, from any file system that Spark reads.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lifeline.llm.hashing import span_hashes, text_chunks, word_spans
from lifeline.llm.known_words import KnownWords
from lifeline.llm.workspace import Workspace

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
WORDS_AT_ONCE = 400
FILE_SCHEMA = "part int, chunk int, first_id long, doc_ids array<long>, sizes array<long>, planes array<binary>"


def pack(ids: np.ndarray, block: int = BLOCK_IDS) -> list[bytes]:
    """The compressed byte planes of all blocks, four for each."""
    press = zstandard.ZstdCompressor(level=3)
    blocks = (ids[i:i + block].astype("<u4").view(np.uint8).reshape(-1, 4) for i in range(0, len(ids), block))
    return [press.compress(plane.tobytes()) for b in blocks for plane in b.T]


def unpack(planes: list[bytes]) -> np.ndarray:
    """The ids as little-endian unsigned 32-bit integers."""
    read = zstandard.ZstdDecompressor().decompress
    raw = [np.frombuffer(read(p), np.uint8) for p in planes]
    return np.concatenate([np.stack(raw[i:i + 4], axis=1).reshape(-1).view("<u4") for i in range(0, len(raw), 4)])


def tokenize_words(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(ids per word, all ids).  The words are tokenized joined by spaces; the
    offsets tell which word a token belongs to."""
    sizes, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
    for i in range(0, len(words), WORDS_AT_ONCE):
        some = words[i:i + WORDS_AT_ONCE]
        found = tokenizer.encode(" ".join(some), add_special_tokens=False)
        starts = np.cumsum([0, *(len(w) + 1 for w in some)])
        at = np.array([a for a, _ in found.offsets], np.int64)
        sizes.append(np.bincount(np.searchsorted(starts, at, "right") - 1, minlength=len(some)))
        ids.append(np.array(found.ids, np.int32))
    return np.concatenate(sizes), np.concatenate(ids)


def encode_texts(tokenizer: Tokenizer, column: pa.Array, known: KnownWords) -> Iterator[np.ndarray]:
    """The ids of each text, in row order; NULL counts as empty."""
    for _, data, offsets in text_chunks(column):
        starts, ends, first = word_spans(data, offsets)
        keys, at, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        known.make_room(len(keys))
        new = known.missing(keys)
        text = data.tobytes()
        words = [text[a:b].decode() for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist(), strict=True)]
        known.add(keys[new], *tokenize_words(tokenizer, words))
        sizes, ids = known.of(keys, which)
        ends = np.concatenate([[0], np.cumsum(sizes)])[first]
        yield from (ids[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True))


def write_token_files(docs: DataFrame, work: Workspace, tokenizer_path: str | None = None,
                      end_id: int = END_ID) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text; other columns are ignored), write the
    files as table ``tokens`` of ``work`` and return it as read back.

    Each document ends with ``end_id``; a NULL or empty text is that id alone.
    Rows without doc_id come first; repeated ones lie side by side.  The tokenizer must drop
    white space and never join words across it; each word is then tokenized
    once.  Its file, by default ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names, is read by the driver.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        definition = file.read()

    def run(batches):
        tokenizer, known = Tokenizer.from_str(definition), KnownWords()
        part, chunk, first_id, held, doc_ids, lists = 0, 0, 0, 0, [], []

        def packed():
            ids = np.concatenate(lists)
            row = {"part": part, "chunk": chunk, "first_id": first_id, "doc_ids": doc_ids,
                   "sizes": [len(x) for x in lists], "planes": pack(ids)}
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("first_id", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                            ("planes", pa.list_(pa.binary()))])
        for batch in batches:
            part = batch.column("part")[0].as_py() if len(batch) else part
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(),
                                   encode_texts(tokenizer, batch.column("text"), known), strict=True):
                doc_ids.append(doc_id)
                lists.append(np.append(ids, np.int32(end_id)))
                held += len(ids) + 1
                if held >= CHUNK_IDS:
                    yield packed()
                    chunk, first_id, held, doc_ids, lists = chunk + 1, first_id + held, 0, [], []
        if lists:
            yield packed()

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return work.save(ordered.withColumn("part", F.spark_partition_id()).mapInArrow(run, FILE_SCHEMA), "tokens")


def token_index(files: DataFrame) -> DataFrame:
    """From written files, each document's ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32``."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda n, s: n + s)).alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))

    def read(batches):
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                ends = np.cumsum([0, *row["sizes"]])
                letters = unpack(row["planes"]).tobytes()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": ends[:-1] + row["part_start"] + row["first_id"],
                    "n_tokens": np.diff(ends),
                    "ids_crc32": [zlib.crc32(letters[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]})

    # One row for each part: sent to the chunks, so that these do not move.
    return files.join(F.broadcast(parts), "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the whole ``documents`` table as token files and read its index back."""
    work = Workspace(spark, "token-files")
    return token_index(write_token_files(spark.read.parquet(f"{base_dir}/documents.parquet"), work))
