"""Removal of byte strings that occur more than once in a corpus.

A byte goes when a string of ``length`` bytes that covers it also starts
anywhere else.  Sorting all suffixes down to that depth, most significant digit
first, would show those strings as groups of equal ones.  This job makes the same
groups from coarse to fine and sorts only what may still be equal:

1. The first digit of a string is its smallest ``GRAM``-byte gram by hash.
   Neighbouring strings mostly share it, so one row stands for a run of them.
   A run whose digit occurs once holds no repeated string.
2. The second digit is the whole run.  Runs that are equal as a whole are
   repeated as a whole.
3. What is left are runs at the ends of repeated passages.  Only their strings
   are compared one by one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeline.llm.hashing import BASE_INVERSE, mix, powers, prefix_sums, text_chunks
from lifeline.llm.known_words import spans
from lifeline.llm.workspace import Workspace

LENGTH = 400
GRAM_SHARE = 0.64
PLACE_BITS = np.uint64(31)


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    n = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.uint64(2**64 - 1))
    padded[:len(x)] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def hashed(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(sums))[starts])


def runs_of_strings(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of string starts with one smallest gram, for texts laid end to end."""
    gram = max(1, int(length * GRAM_SHARE))
    if len(data) < length:
        return {name: np.zeros(0, np.int64) for name in ("text", "first", "more", "lead", "gram", "whole")}
    sums = prefix_sums(data)
    n = len(data) - gram + 1
    grams = mix((sums[gram:] - sums[:-gram]) * powers(BASE_INVERSE, n))
    # Of equal grams in a string the first one counts.
    order = ((grams >> PLACE_BITS) << PLACE_BITS) | np.arange(n, dtype=np.uint64)
    place = (sliding_minimum(order, length - gram + 1) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    starts = spans(offsets[:-1], sizes)
    text = np.repeat(np.arange(len(sizes)), sizes)
    anchor = place[starts]
    opens = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])[:len(starts)])
    closes = np.append(opens[1:], len(starts)) - 1 if len(opens) else opens
    first, last, text, anchor = starts[opens], starts[closes], text[opens], anchor[opens]
    return {"text": text, "first": first - offsets[text], "more": last - first, "lead": anchor - first,
            "gram": grams[anchor].view(np.int64), "whole": hashed(sums, first, last + length).view(np.int64)}


def _runs(length: int):
    def run(batches):
        for batch in batches:
            ids = batch.column("row_id").to_numpy()
            for row, data, offsets in text_chunks(batch.column("text")):
                found = runs_of_strings(data, offsets, length)
                yield pa.RecordBatch.from_pydict({
                    "row_id": ids[row + found["text"].astype(np.int64)], "first": found["first"].astype(np.int32),
                    "more": found["more"].astype(np.int32), "lead": found["lead"].astype(np.int32),
                    "gram": found["gram"], "whole": found["whole"]})

    return run, "row_id long, first int, more int, lead int, gram long, whole long"


def _strings(length: int):
    """Every string of the listed runs: its hash, text and start."""
    def run(batches):
        for batch in batches:
            ids, runs = batch.column("row_id").to_numpy(), batch.column("runs")
            ends = runs.offsets.to_numpy().astype(np.int64)
            first, more = (runs.values.field(name).to_numpy().astype(np.int64) for name in ("first", "more"))
            known = runs.values.field("known").to_numpy(zero_copy_only=False)
            for row, data, offsets in text_chunks(batch.column("text")):
                texts = len(offsets) - 1
                some = slice(ends[row], ends[row + texts])
                text = np.repeat(np.arange(texts), np.diff(ends[row:row + texts + 1]))
                sizes = more[some] + 1
                starts = spans(first[some] + offsets[text], sizes)
                of = np.repeat(text, sizes)
                yield pa.RecordBatch.from_pydict({
                    "string": hashed(prefix_sums(data), starts, starts + length).view(np.int64),
                    "row_id": ids[row + of], "first": (starts - offsets[of]).astype(np.int32),
                    "known": np.repeat(known[some], sizes)})

    return run, "string long, row_id long, first int, known boolean"


def _removal(length: int):
    def run(batches):
        for batch in batches:
            rows = []
            firsts, lasts = batch.column("firsts").to_pylist(), batch.column("lasts").to_pylist()
            for text, first, last in zip(batch.column("text").to_pylist(), firsts, lasts, strict=True):
                data = (text or "").encode()
                removed, count, at, kept = 0, 0, 0, []
                if first:
                    order = np.argsort(first, kind="stable")
                    first, end = np.array(first)[order], np.maximum.accumulate(np.array(last)[order] + length)
                    opens = np.concatenate([[True], first[1:] > end[:-1]])
                    first, end = first[opens].tolist(), end[np.append(np.flatnonzero(opens)[1:], len(end)) - 1].tolist()
                    count = len(first)
                    for a, b in zip(first, end, strict=True):
                        kept.append(data[at:a])
                        removed, at = removed + b - a, b
                kept = b"".join([*kept, data[at:]])
                rows.append((len(data), removed, count, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
            if rows:
                columns = [pa.array(c) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                                 names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    return run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"


def remove_repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every row of ``docs`` (doc_id, text; other columns are ignored) with
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), and what stays:
    ``kept_sha256`` of its bytes and ``kept_text``, without the characters that a
    cut leaves incomplete.

    Strings are judged on the input, in UTF-8, and never cross texts.  A
    NULL text counts as empty; a text shorter than ``length`` keeps all.  Of repeated
    rows each is a text of its own, so all their long strings go.
    """
    work = Workspace(docs.sparkSession, "repeated-spans")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .withColumn("row_id", F.xxhash64("doc_id", "text"))
    run, schema = _runs(length)
    runs = work.save(texts.select("row_id", "text").mapInArrow(run, schema), "runs")
    repeated = work.save(runs.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"), "grams")
    runs = work.save(runs.join(repeated, "gram"), "repeated-runs")
    work.drop("runs", "grams")

    digits = ["gram", "lead", "more", "whole"]
    equal = work.save(runs.groupBy(*digits).agg(F.count("*").alias("n"), F.min(F.struct("row_id", "first")).alias("one")),
                      "equal-runs")
    whole = runs.join(equal.where("n > 1").select(*digits), digits, "left_semi").select("row_id", "first", "more")
    whole = work.save(whole, "whole")
    # One of several equal runs stands for them where others differ.
    open_grams = equal.where("n = 1").select("gram").distinct()
    open_runs = equal.join(open_grams, "gram", "left_semi").select(
        "one.row_id", F.struct("one.first", "more", (F.col("n") > 1).alias("known")).alias("run"))
    open_runs = work.save(open_runs.groupBy("row_id").agg(F.collect_list("run").alias("runs")), "open-runs")
    run, schema = _strings(length)
    strings = texts.join(open_runs, "row_id").select("row_id", "text", "runs").dropDuplicates(["row_id"])
    strings = work.save(strings.mapInArrow(run, schema), "strings")
    work.drop("repeated-runs", "equal-runs", "open-runs")
    again = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    single = strings.where("not known").join(again, "string", "left_semi").select("row_id", "first", F.lit(0).alias("more"))

    removed = whole.union(single).groupBy("row_id").agg(
        F.collect_list("first").alias("firsts"), F.collect_list(F.col("first") + F.col("more")).alias("lasts"))
    removed = work.save(removed, "removed")
    work.drop("strings", "whole")
    run, schema = _removal(length)
    result = work.save(texts.join(removed, "row_id", "left").select("doc_id", "text", "firsts", "lasts")
                       .mapInArrow(run, schema), "result")
    work.keep_only("result")
    return result


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated strings of the whole ``documents`` table."""
    return remove_repeated_spans(spark.read.parquet(f"{base_dir}/documents.parquet"))
