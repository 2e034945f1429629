"""Text operators against brute force on small made-up rows, odd rows included."""

from __future__ import annotations

import itertools
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillpace.llm import decontamination, language_model, licenses, main_text, packing, phrases, quality, sharding, simhash, token_counts
from tillpace.llm.components import connected_components
from tillpace.llm.jobs import tokenizer_file

WORDS = [a + b for a in "ba ce di fo gu la me ni".split() for b in "r st nd lle k s".split()]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def corpus() -> list[tuple[int | None, str | None]]:
    """Invented texts with copies, near copies, repeated rows, nulls, blanks and one long text."""
    rng = random.Random(3)
    rows: list = [(i, prose(rng, rng.randint(3, 300))) for i in range(40)]
    rows += [(100 + i, rows[0][1]) for i in range(30)]
    rows += [(200 + i, rows[1][1] + f" {w}") for i, w in enumerate(WORDS[:10])]
    rows += [(5, rows[5][1]), (5, rows[5][1]), (None, "no id"), (300, None), (301, ""), (302, " \n\t "), (303, "a"), (304, prose(rng, 9000))]
    rows += [(305, "Ünï <|endoftext|>   日本語  don't 😀"), (306, "x" * 5000)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns carry names that the operators use themselves.
    frame = spark.createDataFrame(corpus(), "doc_id long, text string").repartition(3)
    return frame.withColumns({"row": F.lit("x"), "code": F.lit(1), "part": F.lit(None).cast("string")})


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_token_counts_equal_the_library(docs, empty):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    expected = Counter((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in corpus())
    found = token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json"))
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in found.collect()) == expected
    assert found.where("over_limit <> (n_tokens > 2048)").count() == 0
    assert token_counts.count_tokens(empty, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_packing_is_an_exact_round_trip(docs, empty):
    path, capacity = tokenizer_file("byte_bpe_50k.json"), 128
    library = Tokenizer.from_file(path)
    rows = packing.pack_sequences(docs, path, capacity).collect()
    expected = Counter()
    for doc_id, text in corpus():
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
        for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
            expected[doc_id, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    bins = defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for pieces in bins.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    # Best fit in decreasing order needs at most 11/9 of the fewest sequences, and one more.
    fewest = max(math.ceil(sum(r.length for r in rows) / capacity), sum(2 * r.length > capacity for r in rows))
    assert len(bins) <= 11 / 9 * fewest + 1
    assert packing.pack_sequences(empty, path).count() == 0


def test_local_search_keeps_documents_and_never_adds_sequences():
    rng = random.Random(1)
    for _ in range(50):
        lengths = Counter(rng.randint(1, 40) for _ in range(rng.randint(1, 80)))
        packed = packing.best_fit(lengths, 40)
        better = packing.improve(packed, 40)
        assert sum(better.values()) <= sum(packed.values())
        held = Counter()
        for pattern, n in better.items():
            assert sum(pattern) <= 40
            for length in pattern:
                held[length] += n
        assert held == lengths


def test_local_search_ends_only_when_no_exchange_helps():
    rng = random.Random(2)
    for _ in range(30):
        lengths = Counter(rng.randint(8, 25) for _ in range(60))
        better = packing.improve(packing.best_fit(lengths, 40), 40)
        if sum(better.values()) == math.ceil(sum(k * n for k, n in lengths.items()) / 40):
            continue
        for fuller, giver in itertools.product(better, repeat=2):
            if sum(giver) > sum(fuller) or (giver == fuller and better[giver] == 1):
                continue
            given = {sum(c) for k in (1, 2) for c in itertools.combinations(giver, k)}
            assert not [(x, y) for x in (0, *fuller) for y in given if x < y <= x + 40 - sum(fuller)]
    # Best fit leaves pairs of middle-sized documents where threes would fit.
    lengths = Counter(rng.randint(260, 500) for _ in range(200_000))
    packed = packing.best_fit(lengths, 1024)
    assert sum(packing.improve(packed, 1024).values()) < 0.97 * sum(packed.values())


def test_shards_are_near_equal_gapless_and_keep_every_row(docs, empty):
    rows = sharding.assign_shards(docs, 4).collect()
    expected = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in corpus())
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == expected
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)
    assert sharding.assign_shards(empty).count() == 0


def fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1 if words else 0))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(docs, empty):
    codes = [(i, fingerprint(t)) for i, t in corpus()]
    group = list(range(len(codes)))
    for a, b in itertools.combinations(range(len(codes)), 2):
        if (codes[a][1] ^ codes[b][1]).bit_count() <= 3 and group[a] != group[b]:
            group = [group[a] if g == group[b] else g for g in group]
    lowest = {g: min((codes[k][0] for k in range(len(codes)) if group[k] == g and codes[k][0] is not None), default=None) for g in group}
    found = simhash.near_duplicates(docs).collect()
    key = lambda x: tuple((v is None, v) for v in x)
    assert sorted(((r.doc_id, r.code % (1 << 64), r.component_id) for r in found), key=key) == sorted(
        ((i, c, lowest[g]) for (i, c), g in zip(codes, group)), key=key
    )
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(group))
    assert simhash.near_duplicates(empty).count() == 0


def test_pivot_search_connects_what_brute_force_connects():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 20, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in range(300)], np.uint64)
    codes = np.unique(base[rng.integers(0, 20, 300)] ^ flips)
    near = [(a, b) for a, b in itertools.combinations(codes.tolist(), 2) if (a ^ b).bit_count() <= 3]

    def parts(links):
        root = {c: c for c in codes.tolist()}
        for a, b in links:
            old, new = root[a], root[b]
            root = {k: new if v == old else v for k, v in root.items()}
        groups = defaultdict(set)
        for k, v in root.items():
            groups[v].add(k)
        return sorted(map(sorted, groups.values()))

    assert parts(simhash.close_codes(codes, 3)) == parts(near)


def test_crowded_buckets_are_dealt_again_without_losing_links(spark):
    rng = np.random.default_rng(11)
    # All fingerprints share their upper 40 bits, so many buckets hold every one of them.
    codes = sorted({(0x9ABCDEF012 << 24) | int(c) for c in rng.integers(0, 1 << 24, 500)} | {(0x9ABCDEF012 << 24) | 1 << k for k in range(24)})
    frame = spark.createDataFrame([(c - (1 << 64) if c >> 63 else c,) for c in codes], "code long")
    near = spark.createDataFrame([(a - (1 << 64), b - (1 << 64)) for a, b in itertools.combinations(codes, 2) if (a ^ b).bit_count() <= 3], "a long, b long")
    wanted = {(r.node, r.root) for r in connected_components(near).collect()}
    for most in (20, 10_000):
        links = simhash.fingerprint_links(frame, 3, most)
        assert {(r.node, r.root) for r in connected_components(links).collect()} == wanted


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_benchmark_passages_are_found_despite_changed_words(spark, docs):
    rng = random.Random(8)
    item = prose(rng, 40).split()
    changed = [("zzz" if k % 9 == 4 else w) for k, w in enumerate(item)]
    rows = [(1, f"{prose(rng, 50)} {' '.join(item)}. {prose(rng, 9)}"), (2, " ".join(changed).upper()), (3, prose(rng, 200)), (4, None), (5, ""), (6, " ".join(item[:12]))]
    benchmark = spark.createDataFrame([(10, " ".join(item)), (11, None), (12, "too short"), (None, prose(rng, 30))], "item_id long, text string")
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): (r.start_word, r.n_equal) for r in decontamination.contaminated(texts, benchmark).collect()}
    assert found == {(1, 10): (50, 40), (2, 10): (0, sum(w != "zzz" for w in changed))}
    assert {r.doc_id for r in decontamination.drop_contaminated(texts, benchmark).collect()} == {3, 4, 5, 6}
    assert decontamination.drop_contaminated(docs, benchmark.where("false")).count() == docs.count()


def test_short_benchmark_items_changed_near_both_ends_are_found():
    rng = random.Random(12)
    for n, changed in ((15, (1,)), (15, (2, 13)), (20, (1, 18)), (20, (0, 2, 17, 19)), (25, (2, 22)), (25, (1, 3, 21, 23))):
        # Made-up words, each used once.
        item = [f"w{k}x{rng.randrange(10**6)}" for k in range(n)]
        text = ["other" if k in changed else w for k, w in enumerate(item)]
        index = decontamination.SeedIndex([7], [" ".join(item)])
        (found,) = index.search(*_bytes(["before it " + " ".join(text) + " after"]))
        assert [(i, equal) for i, _, _, equal, _ in found] == [(7, n - len(changed))]


def test_every_near_copy_of_a_benchmark_item_is_found():
    rng = random.Random(13)
    items, texts, expected = [], [], []
    for n in [*range(1, 61)] * 5:
        # Made-up words, each used once.
        item = [f"w{len(items)}x{k}" for k in range(n)]
        changed = rng.sample(range(n), n // 5 if n >= 8 else 0)
        texts.append(" ".join(["before", *("other" if k in changed else w for k, w in enumerate(item)), "after"]))
        expected.append(len(items))
        items.append(" ".join(item))
    index = decontamination.SeedIndex([*range(len(items))], items)
    assert [[hit[0] for hit in hits] for hits in index.search(*_bytes(texts))] == [[k] for k in expected]


def test_no_allowed_change_hides_an_item():
    """Every way to change a fifth of the words of short items, and the widest spread ones of longer items."""
    for n in [*range(8, 17), 20, 24, 25, 30]:
        item = [f"w{k}" for k in range(n)]
        index = decontamination.SeedIndex([1], [" ".join(item)])
        choices = itertools.combinations(range(n), n // 5)
        if n > 16:
            choices = {tuple(range(start, n, step))[: n // 5] for step in range(1, 9) for start in range(step)}
        texts = [" ".join("other" if k in changed else w for k, w in enumerate(item)) for changed in choices]
        assert all([hit[0] for hit in hits] == [1] for hits in index.search(*_bytes(texts)))


def test_overlaps_equal_a_plain_search():
    """Few different words, so that many alignments nearly match; the plain version tries them all."""
    rng = random.Random(14)
    draw = lambda n: [rng.choice("abcdef") for _ in range(n)]
    items = [draw(n) for n in (1, 4, 7, 8, 9, 11, 12, 18, 26)]
    texts = [draw(rng.randint(0, 40)) for _ in range(300)]
    index = decontamination.SeedIndex([*range(len(items))], [" ".join(i) for i in items])
    for text, hits in zip(texts, index.search(*_bytes([" ".join(t) for t in texts]))):
        expected = set()
        for number, item in enumerate(items):
            needed = len(item) if len(item) < 8 else min(20, 0.8 * len(item))
            for shift in range(-len(item), len(text)):
                same = [0 <= k + shift < len(text) and text[k + shift] == w for k, w in enumerate(item)]
                spans = [(a, b) for a in range(len(item)) for b in range(a + 1, len(item) + 1)]
                if any(sum(same[a:b]) >= max(needed, 0.8 * (b - a)) - 1e-6 for a, b in spans):
                    expected.add(number)
        assert {hit[0] for hit in hits} == expected
        assert all(hit[4] == (len(items[hit[0]]) >= 8) for hit in hits)


def test_phrases_are_reported_but_delete_nothing(spark):
    texts = spark.createDataFrame([(1, "well yes it is"), (2, "what is the tallest mountain on earth today")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Yes."), (2, "What is the tallest mountain on earth now?")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.is_evidence) for r in decontamination.contaminated(texts, benchmark).collect()}
    assert found == {(1, 1, False), (2, 2, True)}
    assert [r.doc_id for r in decontamination.drop_contaminated(texts, benchmark).collect()] == [1]


def test_license_notices(spark, docs):
    rng = random.Random(9)
    rows = [(1, prose(rng, 60) + " Released under the MIT license. " + prose(rng, 60)), (2, "licensed under the apache license version 2.0"), (3, prose(rng, 90)), (4, None)]
    long_notice = licenses.TEMPLATES["BSD"][0].replace("binary forms", "binary form")
    found = licenses.scan_licenses(spark.createDataFrame([*rows, (5, long_notice)], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found if r.doc_id < 5} == {(1, "MIT"), (2, "Apache-2.0")}
    assert next(r.start_word for r in found if r.doc_id == 1) == 60
    # One changed word breaks five of the shingles, which is more than a fifth of this notice.
    assert not [r for r in found if r.doc_id == 5]
    assert licenses.scan_licenses(docs).count() == 0


def test_licenses_and_their_versions_are_told_apart():
    index = licenses.LicenseIndex(*zip(*((name, t) for name, texts in licenses.TEMPLATES.items() for t in texts)))
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    expected = {
        "The code is available under the MIT License.": ["MIT"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "This program is free software; " + gnu.format("General Public License", 2): ["GPL-2.0"],
        "This library is free software; " + gnu.format("Lesser General Public License", 2.1): ["LGPL-2.1"],
        "This program is free software: " + gnu.format("Affero General Public License", 3): ["AGPL-3.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.  Read the Mozilla Public License 2.0.": ["MPL-2.0"],
        "Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": ["CC-BY-SA-3.0"],
        "Released under CC0 1.0.": ["CC0-1.0"],
        "Licensed under the Apache License, Version 2.0, or released under the MIT License.": ["Apache-2.0", "MIT"],
    }
    assert {text: [hit[0] for hit in hits] for text, hits in zip(expected, index.search(*_lower(list(expected))))} == expected


def test_language_model_sums_to_one_and_matches_counts(spark, docs, empty):
    train = docs.where("doc_id < 40 or doc_id is null")
    texts = [t or "" for i, t in corpus() if i is None or i < 40]
    tokens = [w for t in texts for w in [*t.split(), ""]]
    counts = Counter(tokens)
    model = language_model.fit(train)
    assert (model.tokens, model.vocabulary) == (len(tokens), len(counts))
    # The chances of every word after one word, and of an unknown one, add up to one.
    score = lambda t: model.scores(*_bytes([t]))[0]
    after = lambda first: sum(10 ** (score(f"{first} {w}")[3] - score(f"{first} {w}")[3] + _step(model, first, w)) for w in [*counts, "unknown"])
    assert after(WORDS[0]) == pytest.approx(1)
    n, v = len(tokens), len(counts)
    found = {r.doc_id: r.s for r in docs.select("doc_id", language_model.text_scores(model, "text").alias("s")).collect()}
    for doc_id, text in corpus():
        if doc_id in (3, 205, 300, 301, 303):
            own = [*(text or "").split(), ""]
            expected = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own)
            s = found[doc_id]
            assert (s.n_tokens, s.n_known, s.base_score) == (len(own), sum(w in counts for w in own), pytest.approx(expected))
            assert s.score < 0
    assert language_model.fit(empty).scores(*_bytes(["a b"]))[0][3] == pytest.approx(0)


def _bytes(texts: list[str]):
    from tillpace.llm.text import utf8

    return utf8(pa.array(texts, pa.string()))


def _lower(texts: list[str]):
    return _bytes([t.lower() for t in texts])


def _step(model, first: str, word: str) -> float:
    """log10 P(word | first), from the score of two words less that of the first and of the end."""
    if not word:
        return model.scores(*_bytes([first]))[0][3] - _word_only(model, first)
    both = model.scores(*_bytes([f"{first} {word}"]))[0][3]
    end = model.scores(*_bytes([word]))[0][3] - _word_only(model, word)
    return both - _word_only(model, first) - end


def _word_only(model, word: str) -> float:
    """log10 P(word | begin), by the same formula on stored counts."""
    tokens, _ = language_model._tokens(*_bytes([word]))
    rows = model.words.find(tokens)
    pair = int(model.pairs.find(language_model._pair_key(tokens[:1], tokens[1:2]))["count"][0])
    kinds = int(rows["kinds_before"][1])
    single = (kinds - model.word_discounts[min(kinds, 3)]) / model.pair_kinds + model.unseen_mass / (model.vocabulary + 1)
    spared = sum(model.pair_discounts[k] * int(rows[f][0]) for k, f in ((1, "once"), (2, "twice"), (3, "more")))
    return math.log10((pair - model.pair_discounts[min(pair, 3)] + spared * single) / int(rows["followers"][0]))


def test_quality_network_learns_and_scores_every_row(spark, docs, empty):
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.randint(5, 80)) if i % 2 else "!! ".join(prose(rng, rng.randint(5, 80)).upper().split())) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = texts.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    net = quality.fit_quality(texts.where("doc_id < 300"), labels, epochs=6)
    scored = texts.where("doc_id >= 300").withColumn("score", quality.quality_score(net, "text")).collect()
    assert sum((r.score >= 0.5) == r.doc_id % 2 for r in scored) >= 97
    assert docs.where(quality.quality_score(net, "text").between(0, 1)).count() == docs.count()
    assert quality.fit_quality(empty, labels).probability(*_bytes(["a", ""]), net.byte_pairs()).min() > 0.5


def test_phrase_fingerprints(docs, empty):
    rng = random.Random(2)
    a, b = prose(rng, 900), prose(rng, 900)
    rows = phrases.column_sketches(pa.array([a, "shifted by this " + a, b, a, "", None]))
    assert (rows[0] == rows[3]).all() and (rows[0] == phrases.column_sketches(pa.array([a]))[0]).all()
    like = phrases.likeness(np.repeat(rows[:1], 6, 0), rows)
    assert like[1] > 0.85 and like[2] < 0.2 and like[4] == 0
    assert phrases.likeness(rows[4:5], rows[5:6])[0] == 1
    marked = docs.select("doc_id", "text", phrases.fingerprint("text").alias("own"))
    found = marked.withColumn("self", phrases.fingerprint_likeness("own", "own")).collect()
    by_text = {r.text or "": r.own for r in found}
    assert len(found) == len(corpus()) and all(r.self == 1 and r.own == by_text[r.text or ""] and len(r.own) == 256 for r in found)
    assert empty.select(phrases.fingerprint("text")).count() == 0


def test_groups_of_equal_texts_share_a_shard(spark):
    rng = random.Random(21)
    texts = [prose(rng, 12) for _ in range(400)]
    rows = [(20 * i + k, text) for i, text in enumerate(texts) for k in range(20)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    shards, sizes = defaultdict(set), Counter()
    for r in found:
        shards[r.doc_id // 20].add(r.shard)
        sizes[r.shard] += r["size"]
    assert len(shards) == 400 and all(len(s) == 1 for s in shards.values())
    assert len(sizes) == 8 and max(sizes.values()) < 1.12 * min(sizes.values())


def test_line_breaks_and_formulas_inside_a_paragraph():
    body = "This first paragraph is long enough to be told from a menu.<br/>Its second line follows, with <math><mi>x</mi></math> inside."
    assert main_text.extract(f"<article><p>{body}</p></article>") == (
        "This first paragraph is long enough to be told from a menu. Its second line follows, with inside."
    )


def test_main_text(spark):
    article = "The first paragraph of this article is long enough to be told from a menu."
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header>Site name</header><nav><a href=x>Home</a></nav>
    <div class="cookie-notice">We use cookies to remember what you read on this site, as explained elsewhere.</div>
    <article><h1>A &amp; B</h1><p>{article}<p>Caf&eacute;&nbsp; <b>bold</b>\n text.</p><script>var x = "</p>";</script></article>
    <section id="comments"><p>I read this article twice and would like to say that it is very good.</p></section>
    <aside>Other news</aside><form>Mail</form><footer>&copy; 2020</footer></body></html>"""
    rows = [(1, "u", page), (2, "u", None), (3, "u", ""), (4, None, "<nav>only <a>menu"), (5, "u", f"<div><p>{article}</p><p>{article}</p></div><!-- open"), (1, "u", page)]
    found = main_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts == {1: f"A & B\n{article}\nCafé bold text.", 2: "", 3: "", 4: "", 5: f"{article}\n{article}"}
    assert len(found) == 6 and all(r.n_chars == len(r.text) for r in found)


def test_names_of_wrappers_do_not_delete_the_article():
    article = "The first paragraph of this article is long enough to be told from a menu."
    more = "The second paragraph goes on for about as many words as the first one did before."
    comment = "<p>I read this article twice and would like to say that it is very good.</p>"
    body = f"<p>{article}</p><p>{more}</p>"
    for name in ("content-sidebar-wrap", "has-sidebar", "no-comments", "with-nav"):
        for inner in (f"<main>{body}</main>", f"<article>{body}</article>", f"<div>{body}</div>"):
            page = f'<div class="{name}"><div class="{name}">{inner}<aside>Other news</aside><div class="sidebar">{comment}</div></div></div>'
            assert main_text.extract(page) == f"{article}\n{more}"
    assert main_text.extract(f"<form><main>{body}</main></form>") == f"{article}\n{more}"
    # Comments stay out, even if they are longer than the article or article elements themselves.
    assert main_text.extract(f'<div>{body}</div><div id="comments">{comment * 5}</div>') == f"{article}\n{more}"
    page = f'<div class="has-sidebar"><article>{body}</article><div id="comments"><article>{comment * 5}</article></div></div>'
    assert main_text.extract(page) == f"{article}\n{more}"


def test_minimum_cut_equals_all_labellings():
    rng = random.Random(6)
    for _ in range(60):
        n = rng.randint(1, 7)
        scores = [rng.randint(-9, 9) for _ in range(n)]
        ties = [(a, b, rng.randint(0, 6)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.6]
        cost = lambda kept: sum(abs(s) for s, k in zip(scores, kept) if s and k != (s > 0)) + sum(c for a, b, c in ties if kept[a] != kept[b])
        assert cost(main_text.minimum_cut(scores, ties)) == min(map(cost, itertools.product((False, True), repeat=n)))


def test_tokenizer_folder_is_set():
    assert os.path.exists(tokenizer_file("byte_bpe_50k.json"))
