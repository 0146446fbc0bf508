"""The corpus pipeline on odd rows, and parts of packing and scoring against plain versions.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline as P
from tidemark.llm import tokens
from tidemark.llm.packing import FreeSpace, first_fit_decreasing
from tidemark.llm.quality import SHRINKAGE, quality_scores, statistics
from tidemark.llm.repeated_spans import without_repeated_spans
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.tokens import WordEncoder, read_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"


def documents(n: int = 80) -> list[tuple]:
    r = random.Random(3)
    words = [a + b for a in ("ba", "do", "fe", "gi", "ku", "lo") for b in ("n", "r", "st", "mi", "ta")]
    texts = [" ".join(r.choices(words, k=r.randrange(5, 120))) for _ in range(n)]
    texts += [None, "", " \n", texts[0].upper(), texts[1], texts[1] + " end", "word " * 30_000]
    rows = [(i, t, None if i % 7 == 0 else "en", [None, "a", "b"][i % 3], None, "clash") for i, t in enumerate(texts)]
    return rows + [rows[2], (None, texts[5], "en", "a", 1, None)]


@pytest.fixture(scope="module")
def root(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame(documents(), SCHEMA).write.parquet(f"{out}/documents.parquet")
    return out


@pytest.fixture
def tokenizer_dir():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_every_stage_takes_odd_rows_and_empty_tables(spark, root, tokenizer_dir):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = docs.columns
    for name, stage in P.STAGES:
        assert stage(spark, docs.limit(0), root).count() == 0, name
        before, docs = {tuple(r) for r in docs.collect()}, stage(spark, docs, root)
        if name != P.STAGES[-1][0]:
            assert docs.columns == columns and {tuple(r) for r in docs.collect()} <= before and before, name
    pieces = docs.collect()
    assert pieces and {p.sequence_id for p in pieces} and max(p.offset + p.length for p in pieces) <= 4096


def test_exact_and_near_copies_leave_one_document_each(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    texts = [r.text for r in P.without_exact_copies(spark, docs, root).collect()]
    folded = [(t or "").lower() for t in texts]
    assert len(folded) == len(set(folded)) == len({(r[1] or "").lower() for r in documents()})
    kept = [r.text for r in P.without_near_copies(spark, docs, root).collect()]
    assert documents()[1][1] in kept and documents()[1][1] + " end" not in kept


def test_free_space_finds_the_first_bin_with_room():
    r = random.Random(8)
    for bins in (1, 2, 7, 64):
        space, room = FreeSpace(bins, 100), [100] * bins
        for size in r.choices(range(1, 60), k=200):
            if max(room) < size:
                break
            first = next(i for i, free in enumerate(room) if free >= size)
            room[first] -= size
            assert space.put(size) == first
    packed = first_fit_decreasing([60, 50, 40, 30, 20], 100)
    assert packed == [[0, 2], [1, 3, 4]]


def test_quality_scores_equal_a_plain_discriminant(spark, root):
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    known = {i: i % 2 for i in range(60) if zlib.crc32(str(i).encode()) % 5}
    rows = [(statistics(r[1]), known[r[0]]) for r in documents() if r[0] in known]
    x, y = np.array([a for a, _ in rows]), np.array([b for _, b in rows])
    pooled = np.diag(sum((y == k).mean() * x[y == k].var(axis=0) for k in (0, 1)) + 1e-6)

    def log_density(point, k):
        spread = (1 - SHRINKAGE) * np.cov(x[y == k].T, bias=True) + SHRINKAGE * pooled
        away = point - x[y == k].mean(axis=0)
        return np.log((y == k).mean()) - 0.5 * np.linalg.slogdet(spread)[1] - 0.5 * away @ np.linalg.solve(spread, away)

    texts = {r[0]: r[1] for r in documents()}
    for row in quality_scores(docs, labels).collect():
        point = statistics(texts[row.doc_id] if row.doc_id is not None else documents()[-1][1])
        odds = np.clip(log_density(point, 0) - log_density(point, 1), -50, 50)
        assert row.score == pytest.approx(1 / (1 + np.exp(odds)), abs=1e-5)


def test_texts_longer_than_a_slice(spark, tokenizer_dir):
    r = random.Random(5)
    long = " ".join(r.choices(["alpha", "Beta", "gamma,", "delta\n", "ünï"], k=400_000))
    docs = spark.createDataFrame([(1, "short"), (2, long), (3, long[1000:2000])], "doc_id long, text string")
    definition, path = read_tokenizer(f"{tokenizer_dir}/byte_bpe_50k.json"), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/files"
    write_token_files(docs, path, definition, end_id=0)
    ids = {x.doc_id: np.frombuffer(x.ids, "<u4").tolist() for x in read_token_files(spark, path).collect()}
    plain = Tokenizer.from_str(definition)
    assert ids == {d: plain.encode(t, add_special_tokens=False).ids + [0] for d, t in ((1, "short"), (2, long), (3, long[1000:2000]))}
    removed = {x.doc_id: x.n_removed for x in without_repeated_spans(docs).collect()}
    assert removed[1] == 0 and removed[3] == len(long[1000:2000].encode())


def test_words_are_remembered_right_after_forgetting(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 40)
    r, definition = random.Random(6), read_tokenizer(f"{tokenizer_dir}/word_bpe_49k.json")
    encoder, plain = WordEncoder(definition), Tokenizer.from_str(definition)
    for _ in range(30):
        texts = [" ".join(str(r.randrange(60)) + r.choice("aBé") for _ in range(9)) for _ in range(4)]
        ids, begins = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(begins, begins[1:])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(encoder.begins) < 120
