"""The jobs over a folder of text tables, and the corpus pipeline, on a small made-up corpus with planted faults."""

from __future__ import annotations

import random
import zlib

import pytest

import corpus_pipeline
from tillpace.llm import jobs

WORDS = [a + b for a in "ba ce di fo gu la me ni po ru".split() for b in "r st nd lle k s m".split()]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good prose, junk, copies, a leaked benchmark passage and odd rows."""
    rng = random.Random(17)
    good = [(i, sentence(rng, 60), "xx") for i in range(200)]
    junk = [(200 + i, "$$$ 0000 ### " * rng.randint(5, 30), "xx") for i in range(100)]
    item = sentence(rng, 30)
    odd = [(400, good[0][1], "xx"), (401, good[0][1], None), (402, f"{sentence(rng, 40)} {item} {sentence(rng, 40)}", "xx"), (403, None, "xx"), (404, "", None)]
    root = tmp_path_factory.mktemp("corpus")
    tables = {
        # The last column carries a name that operators use themselves.
        "documents": ([(i, t, lang, "web", 7) for i, t, lang in good + junk + odd], "doc_id long, text string, lang string, source string, code int"),
        "labels": ([(i, int(i < 200), 0) for i in range(300)] + [(None, 1, 0), (5, None, None)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item), (2, None), (3, "yes")], "item_id long, text string"),
        "pages": ([(1, "u", f"<article><p>{good[1][1]}</p></article><nav>Home</nav>"), (2, None, None)], "page_id long, url string, html string"),
        "embeddings": ([(i, [rng.gauss(0, 1) for _ in range(8)], i % 3) for i in range(40)], "vec_id long, embedding array<float>, label int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


COLUMNS = {
    jobs.document_token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    jobs.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    jobs.packed_sequences: "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint",
    jobs.document_shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    jobs.language_model_scores: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    jobs.document_quality: "doc_id bigint, held_out boolean, score double, predicted int",
    jobs.near_duplicate_groups: "doc_id bigint, fingerprint string, component_id bigint",
    jobs.whitened_embeddings: "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double",
    jobs.embedding_codes: "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string",
    jobs.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
}


@pytest.mark.parametrize("job", COLUMNS, ids=lambda job: job.__name__)
def test_columns_and_held_out_documents(spark, folder, job):
    found = job(spark, folder)
    assert ", ".join(" ".join(c) for c in found.dtypes) == COLUMNS[job]
    rows = found.collect()
    assert rows
    if "held_out" in found.columns:
        parts, kept_out = {"document_languages": (5, 0), "language_model_scores": (5, 1), "document_quality": (3, 1)}[job.__name__]
        assert len(rows) == 305
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == kept_out) for r in rows)


def test_pipeline_removes_what_it_should_and_nothing_else(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    left = {r.doc_id for r in rows}
    # Junk, two of three equal texts and the leak go; empty texts may go with the junk.
    assert len(left & {0, 400, 401}) == 1 and not left & set(range(200, 300)) and 402 not in left
    assert left >= set(range(1, 200))
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality classifier", "near-duplicates", "benchmark decontamination", "sequence packing"]
    docs = jobs.table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
