"""Whitening, vector codes and language identification against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillpace.llm import jobs, language_id, polynomials, vector_codes, whitening
from tillpace.llm.text import utf8

VECTORS = "vec_id long, embedding array<float>, label int"


def vectors(n: int = 300, d: int = 12) -> list[tuple]:
    """Invented vectors: two equal dimensions, one constant one, copies, and rows that cannot be used."""
    rng = np.random.default_rng(5)
    x = rng.normal(0, 0.2, (n, d)).astype(np.float32)
    x[:, 3], x[:, 7], x[40:80] = x[:, 2], 0.5, x[40]
    rows = [(i, v.tolist(), i % 4 or None) for i, v in enumerate(x)]
    broken = [None, [], [0.1] * (d - 1), [0.1] * (d - 1) + [None], [math.nan] * d, [0.1] * (d - 1) + [-math.inf]]
    return rows + [(1000 + i, v, 1) for i, v in enumerate(broken)] + [rows[5], (None, rows[6][1], 2)]


def usable(rows: list[tuple], d: int = 12) -> list[tuple]:
    return [r for r in rows if r[1] and len(r[1]) == d and all(v is not None and math.isfinite(v) for v in r[1])]


@pytest.fixture(scope="module")
def table_dir(spark, tmp_path_factory):
    """A function that stores rows as a one-table folder; the extra columns carry names that the jobs use themselves."""

    def store(rows, schema, name):
        root = str(tmp_path_factory.mktemp("tables"))
        frame = spark.createDataFrame(rows, schema).repartition(3)
        frame.withColumns({"v": F.lit("x"), "c": F.lit(1), "of": F.lit(2), "w": F.lit(None).cast("string")}).write.parquet(f"{root}/{name}.parquet")
        return root

    return store


def test_characteristic_polynomials_and_roots():
    rng = np.random.default_rng(1)
    for d in (1, 2, 7):
        half = rng.integers(-9, 9, (d, d)).astype(object)
        square = half @ half.T
        found = polynomials.from_residues({p: polynomials.characteristic_residues(square, p) for p in polynomials.primes_needed(square)})
        assert np.allclose(np.array(found[::-1], float), np.poly(square.astype(float)), rtol=1e-9, atol=1e-6)
    # (x - 2)^2 (x - 5) x
    assert polynomials.largest_roots([0, -20, 24, -9, 1], 9, 10) == [(5 << 10, 1), (2 << 10, 2)]
    assert polynomials.large_primes(2) == [2147483647, 2147483629]


def test_whitening_equals_a_plain_eigendecomposition(table_dir, spark):
    rows = vectors()
    found = jobs.whitened_embeddings(spark, table_dir(rows, VECTORS, "embeddings")).collect()
    kept = usable(rows)
    x = np.floor(64 * np.array([r[1] for r in kept], np.float32).astype(float))
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:10], axes[:, ::-1][:, :10]  # the constant and the doubled dimension add no variance
    expected = centred @ axes / np.sqrt(values)
    deviation = ((len(x) * x - x.sum(0)) ** 2).sum(1)
    assert len(found) == 10 * len(kept) and {r.n for r in found} == {len(kept)}
    assert max(r.identity_error for r in found) < 1e-12
    by_row = {(r.vec_id, r.component): r for r in found}
    signs = [math.copysign(1, by_row[0, k + 1].whitened * expected[0, k]) for k in range(10)]
    for i, (vec_id, _, _) in enumerate(kept):
        for k in range(10):
            r = by_row[vec_id, k + 1]
            assert abs(r.whitened - signs[k] * expected[i, k]) < 1e-9 and r.deviation == deviation[i]
            assert abs(r.explained - values[k] / centred.var(0).sum()) < 1e-12


def test_components_of_equal_eigenvalues_are_orthonormal(spark):
    # Each axis on its own, both ways: all four eigenvalues are equal.
    rows = [(k, [float(s * (k == j)) for j in range(4)]) for k in range(4) for s in (1, -1)]
    frame, law = whitening.fit(spark.createDataFrame(rows, "vec_id long, e array<double>"), "e")
    assert np.allclose(law.components.T @ law.components, np.eye(4), atol=1e-15)
    assert np.allclose(law.eigenvalues, 64**2 / 4) and np.allclose(law.explained, 0.25)
    assert whitening.identity_error(law, frame, "e") < 1e-14


def test_large_entries_stay_exact(spark):
    rows = [([2.0**30, 1.0],), ([-(2.0**30), 2.0],), ([5.0, 3.0],), ([2.0**40, 1.0],)]
    frame, law = whitening.fit(spark.createDataFrame(rows, "e array<double>"), "e")
    x = [[int(64 * v) for v in r[0]] for r in rows[:3]]
    sums = [sum(c) for c in zip(*x)]
    found = {int(r[0]) for r in frame.select(whitening.whiten(law, "e").deviation).collect()}
    assert found == {sum((3 * v - s) ** 2 for v, s in zip(row, sums)) for row in x}


def test_vectors_without_variance_have_no_components(table_dir, spark):
    for rows in ([], [(1, [0.5, 0.25], 0)], [(i, [0.5, 0.25], 0) for i in range(9)], [(1, None, 0)]):
        assert jobs.whitened_embeddings(spark, table_dir(rows, VECTORS, "embeddings")).count() == 0


def plain_codes(kept: list[tuple], parts: int = 8) -> tuple[list[tuple[str, int]], str]:
    order = sorted(kept, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = -(-len(kept[0][1]) // parts)

    def cut(vector):
        units = [math.floor(4096 * float(np.float32(v))) for v in vector] + [0] * (parts * width - len(vector))
        return [units[p * width : p * width + width] for p in range(parts)]

    books = list(map(list, zip(*[cut(r[1]) for r in order[:16]])))
    rows = [cut(r[1]) for r in kept]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            owner = [nearest(row[p], book)[1] for row in rows]
            for k in set(owner):
                mine = [row[p] for row, o in zip(rows, owner) if o == k]
                book[k] = [sum(c) // len(mine) for c in zip(*mine)]
    best = [[nearest(row[p], books[p]) for p in range(parts)] for row in rows]
    text = ",".join(str(v) for book in books for entry in book for v in entry)
    return [("".join(f"{k:02x}" for _, k in b), sum(e for e, _ in b)) for b in best], hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("n, d", [(300, 16), (300, 12), (9, 24)])
def test_vector_codes_equal_a_plain_search(table_dir, spark, n, d):
    rows = [(i, v, label) for i, v, label in vectors(n, d)] if n > 100 else [(i, [0.1 * i * (j % 3) for j in range(d)], None) for i in range(n)]
    found = jobs.embedding_codes(spark, table_dir(rows, VECTORS, "embeddings")).collect()
    kept = usable(rows, d)
    codes, digest = plain_codes(kept)
    losses = Counter()
    for (_, _, label), (_, error) in zip(kept, codes):
        losses[label] += error
    expected = Counter((r[0], code, error, losses[r[2]], digest) for r, (code, error) in zip(kept, codes))
    assert Counter(map(tuple, found)) == expected


def test_tables_without_vectors_have_no_codes(table_dir, spark):
    for rows in ([], [(1, None, 0), (2, [math.nan], 0)]):
        assert jobs.embedding_codes(spark, table_dir(rows, VECTORS, "embeddings")).count() == 0


def test_walsh_transform_keeps_distances_and_counts_sign_changes():
    changes = (np.diff(np.sign(vector_codes.walsh(np.eye(32, dtype=int))), axis=0) != 0).sum(0)
    assert changes.tolist() == list(range(32))
    rng = np.random.default_rng(2)
    for d in (1, 5, 8):
        a, b = rng.integers(-99, 99, (2, 50, d))
        size = vector_codes.walsh(a).shape[1]
        assert (((vector_codes.walsh(a) - vector_codes.walsh(b)) ** 2).sum(1) == size * ((a - b) ** 2).sum(1)).all()


# Invented syllables of three made-up languages, some of them shared.
SYLLABLES = {"aa": "ba ce di fo gu la".split(), "bb": "sch üb pf ei lich la".split(), "cc": "日本 語で す 大 la".split()}


def documents() -> list[tuple]:
    rng = random.Random(4)
    rows = []
    for i in range(240):
        lang = ("aa", "aa", "bb", "cc")[i % 4]
        words = ["".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(4, 60))]
        rows.append((i, " ".join(words).title() + ".", lang))
    odd = [(500, None, "aa"), (501, "", "bb"), (502, " 12, 3! ", "aa"), (503, "schlich " * 30000, "bb"), (504, "Bacedi fogu.", None), (505, "x", None)]
    return rows + odd + [rows[3], (None, rows[5][1], "aa")]


def test_languages_of_held_out_documents(table_dir, spark):
    rows = documents()
    root = table_dir(rows, "doc_id long, text string, lang string", "documents")
    found = {r.doc_id: r for r in jobs.document_languages(spark, root).collect()}
    assert jobs.document_languages(spark, root).count() == len(rows)
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:240])
    assert 20 < sum(r.held_out for r in found.values()) < 80
    assert [found[i].lang_pred for i in (500, 501, 502, 503, 504, 505)] == ["und", "und", "und", "bb", "aa", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())
    empty = table_dir([], "doc_id long, text string, lang string", "documents")
    assert jobs.document_languages(spark, empty).count() == 0


def test_filters_hold_every_common_ngram(spark):
    """Compared with plain sets; filters may hold more n-grams by chance, but never fewer."""
    rows = documents()
    share = 0.002
    filters = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), share)
    counts = {lang: Counter() for lang in SYLLABLES}
    for _, text, lang in rows:
        if text and lang:
            clean = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in text.lower().encode()).split()
            padded = b" " + b" ".join(clean) + b" "
            counts[lang].update(padded[k : k + 4] for k in range(len(padded) - 3))
    common = {lang: {g for g, n in c.items() if n >= share * c.total()} for lang, c in counts.items()}
    assert filters.languages == ["aa", "bb", "cc"]
    assert (filters.chance() < 0.01).all()
    texts = [t for _, t, _ in rows if t]
    found, total = filters.counts(*utf8(pa.array([t.lower() for t in texts])))
    extra = np.zeros(3)
    for text, held, n in zip(texts, found, total):
        clean = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in text.lower().encode()).split()
        padded = b" " + b" ".join(clean) + b" " if clean else b""
        grams = [padded[k : k + 4] for k in range(len(padded) - 3)]
        assert n == len(grams)
        more = held - [sum(g in common[lang] for g in grams) for lang in filters.languages]
        assert (more >= 0).all()
        extra += more
    assert (extra <= 0.02 * total.sum()).all()


def test_more_than_64_languages(spark):
    # Each made-up language has one word of its own.
    names = [f"l{k:03}" for k in range(70)]
    rows = [(name, f"{name.translate(str.maketrans('0123456789', 'abcdefghij'))}zz " * 3) for name in names]
    frame = spark.createDataFrame(rows, "lang string, text string")
    filters = language_id.fit(frame)
    assert filters.masks.shape[0] == 2
    assert frame.where(language_id.language(filters, "text").lang != F.col("lang")).count() == 0
