"""Vector codes against a plain search of every codebook entry."""

import hashlib
import math
import random

import numpy as np

from lifeline.llm import vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, code string, row int"


def made_up_vectors():
    pick = random.Random(2)
    rows = [(i, [pick.choice([-0.5, 0.0, 0.004, 0.3, pick.random()]) for _ in range(32)], pick.choice([0, 1, None]), "c", 1)
            for i in range(150)]
    rows += [(3, rows[3][1], 5, "c", 1), (None, rows[4][1], 0, "c", 1), (200, None, 0, "c", 1),
             (201, [None] + [0.0] * 31, 0, "c", 1), (202, [math.inf] + [0.0] * 31, 0, "c", 1),
             (203, [math.nan] + [0.0] * 31, 0, "c", 1), (204, [0.0] * 16, 0, "c", 1), (205, [], 0, "c", 1),
             (206, [3e38] * 32, 1, "c", 1)]
    pick.shuffle(rows)
    return rows


def plain_codes(rows):
    usable = [r for r in rows if r[1] and len(r[1]) == 32 and all(x is not None and math.isfinite(x) for x in r[1])]
    usable.sort(key=lambda r: (r[0] is None, r[0] or 0))
    parts = [[[max(-2**24, min(2**24, math.floor(256 * float(np.float32(x))))) for x in r[1][i:i + 2]]
              for i in range(0, 32, 2)] for r in usable]
    books = [[parts[v][p] for v in range(64)] for p in range(16)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(books[p]))

    for _ in range(2):
        chosen = [[nearest(p, v[p])[1] for p in range(16)] for v in parts]
        for p in range(16):
            for entry in range(64):
                held = [v[p] for v, c in zip(parts, chosen) if c[p] == entry]
                if held:
                    books[p][entry] = [sum(x) // len(held) for x in zip(*held)]
    found = [[nearest(p, v[p]) for p in range(16)] for v in parts]
    codes = [(r[0], "".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f), r[2]) for r, f in zip(usable, found)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return [(i, c, e, sum(f for _, _, f, other in codes if other == label), digest) for i, c, e, label in codes]


def test_codes_equal_plain_search(spark, tmp_path):
    rows = made_up_vectors()
    spark.createDataFrame(rows, VECTORS).repartition(4).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = [tuple(r) for r in vector_codes.coded_embeddings(spark, str(tmp_path)).collect()]
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(got, key=key) == sorted(plain_codes(rows), key=key)


def test_few_or_no_vectors(spark, tmp_path):
    rows = [(1, [0.5] * 16, None, "c", 1), (2, [0.25] * 16, None, "c", 1)]
    vectors = spark.createDataFrame(rows, VECTORS)
    books = vector_codes.learn_codebooks(vectors)
    coded = vector_codes.encode_vectors(vectors.drop("code"), books)
    decoded = vector_codes.decode_vectors(coded, books).select("vec_id", "decoded").collect()
    assert {r.vec_id: r.decoded for r in decoded} == {1: [0.5] * 16, 2: [0.25] * 16}
    vectors.where("false").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes.coded_embeddings(spark, str(tmp_path)).count() == 0
