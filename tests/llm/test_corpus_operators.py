"""Corpus operators against brute force on small tables with odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidemark.llm import repeated_spans as spans
from tidemark.llm.exact_copies import drop_copies, mark_copies
from tidemark.llm.mixing import mix_report, mixed_rows
from tidemark.llm.near_copies import _sketches, near_copies
from tidemark.llm.neighbours import nearest
from tidemark.llm.packing import pack, packed_pieces
from tidemark.llm.quality import quality_scores
from tidemark.llm.similar_lines import one_word_apart, repeated_lines, without_repeated_lines
from tidemark.llm.token_files import LONGEST_CODE, code_lengths, read_token_files, write_token_files
from tidemark.llm.tokens import WordEncoder, read_tokenizer
from tidemark.llm.toxicity import toxicity_scores
from tidemark.session import fresh_work_dir

SCHEMA = "doc_id long, text string, source string, size int, kept string"


def words(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices([a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrs"], k=n)


def corpus() -> list[tuple]:
    long = words(1, 3000)
    edited = long[:1500] + ["Édition"] + long[1500:]
    base = words(2, 120)
    texts = [
        None, "", "  \n\t ", "One two", "one TWO", "ONE two", "one two three four five", " ".join(long), " ".join(edited),
        " ".join(base), " ".join(base[:60] + ["changed"] + base[61:]), " ".join(base[10:]), " ".join(words(3, 120)),
        "É e", "é e", "a  \n\n b  ", "\n".join([" ".join(base[:20]), " ".join(base[:9] + base[10:20]), "short line", "short lines"]),
        "x" * 900, "x" * 401, "tail\n\n\n",
    ]
    rows = [(i * 3 + 1, text, [None, "b", "a", "c"][i % 4], i, "clash") for i, text in enumerate(texts)]
    return rows + [(100 + i, " ".join(base), "a", None, None) for i in range(5)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def fold(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def test_exact_copies_match_grouping_by_text(docs, empty):
    groups = defaultdict(list)
    for doc_id, text, *_ in corpus():
        groups[fold(text)].append(doc_id)
    expected = {d: (max(ids), len(ids), d == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for d in ids}
    assert {r.doc_id: tuple(r)[1:] for r in mark_copies(docs, "largest").collect()} == expected
    kept = drop_copies(docs, "smallest")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(ids) for ids in groups.values())
    assert mark_copies(empty).count() == drop_copies(empty).count() == 0


def test_a_text_with_very_many_copies_is_merged_over_its_runs(spark):
    rows = spark.range(2500).selectExpr("id as doc_id", "if(id % 5 = 0, concat('own ', id), 'The same') as text")
    marked = mark_copies(rows, "largest").filter("group_size > 1")
    assert [tuple(r) for r in marked.select("keep_id", "group_size").distinct().collect()] == [(2499, 2000)]
    assert drop_copies(rows.unionByName(rows), "largest").count() == 501


def water_fill(sizes: list[int], weights: list[float], cap: float) -> list[float]:
    clamped = set()
    while True:
        rest = sum(sizes) - sum(sizes[i] * cap for i in clamped)
        level = rest / max(sum(w for i, w in enumerate(weights) if i not in clamped), 1e-9)
        over = {i for i, w in enumerate(weights) if i not in clamped and level * w > sizes[i] * cap}
        if not over:
            return [sizes[i] * cap if i in clamped else level * w for i, w in enumerate(weights)]
        clamped |= over


def test_source_mix_follows_water_filling_and_repeats(spark, docs, empty):
    counts = Counter({"a": 9000, "b": 40, "c": 500, None: 2000})
    rows = [(i * 10_000 + j, " ".join(["w"] * 10), source) for i, (source, n) in enumerate(counts.items()) for j in range(n // 10)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    report = mix_report(table).join(table.select("doc_id", "source"), "doc_id").collect()
    names = ["a", "b", "c", None]
    targets = dict(zip(names, water_fill([counts[n] for n in names], [1, 2, 3, 1], 3)))
    for name in names:
        own = [r for r in report if r.source == name]
        assert all(r.target == pytest.approx(targets[name]) and r.taken <= 3 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - targets[name]) <= 10
    assert sorted(report) == sorted(mix_report(table).join(table.select("doc_id", "source"), "doc_id").collect())
    assert mixed_rows(docs).columns == docs.columns
    assert mixed_rows(docs).count() == sum(r.epochs for r in mix_report(docs).collect())
    assert mix_report(empty).count() == mixed_rows(empty).count() == 0


def test_near_copies_match_all_pairs(docs, empty):
    sets = {}
    for doc_id, text, *_ in corpus():
        w = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}
    root = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: tuple(r)[1:] for r in near_copies(docs).collect()}
    assert found == {d: (len(sets[d]), root[d], root[d] == d) for d in sets}
    assert near_copies(empty).count() == 0


def without_repeats(texts: dict[int, bytes]) -> dict[int, tuple]:
    n, expected = spans.LENGTH, {}
    seen = Counter(t[i:i + n] for t in texts.values() for i in range(len(t) - n + 1))
    for doc_id, text in texts.items():
        gone = {j for i in range(len(text) - n + 1) if seen[text[i:i + n]] > 1 for j in range(i, i + n)}
        kept = bytes(b for j, b in enumerate(text) if j not in gone)
        expected[doc_id] = (len(text), len(gone), sum(j - 1 not in gone for j in gone), kept)
    return expected


def test_repeated_strings_match_brute_force(spark, docs, empty):
    passage = " ".join(words(5, 130))
    extra = [(500 + i, " ".join(words(50 + i, 40)) + passage[i * 7:] + " ".join(words(90 + i, 30)), "a", 1, "") for i in range(6)]
    texts = {r[0]: (r[1] or "").encode() for r in corpus() + extra}
    table = docs.unionByName(spark.createDataFrame(extra, SCHEMA))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in spans.without_repeated_spans(table).collect()}
    assert found == without_repeats(texts)
    assert spans.without_repeated_spans(empty).count() == 0


def test_a_passage_in_very_many_texts_is_not_sorted_in_one_task(spark, monkeypatch):
    sort_aligned, passage = spans._repeated_parts, " ".join(words(6, 110))[:420]

    def sort_few(group):
        if len(group) > 2000:
            raise MemoryError(f"{len(group)} stretches in one task")
        return sort_aligned(group)

    monkeypatch.setattr(spans, "_repeated_parts", sort_few)
    texts = {i: f"{i * 7919 % 10007:05d} {passage} {i * 104729 % 10009:05d}".encode() for i in range(2200)}
    table = spark.createDataFrame([(i, t.decode()) for i, t in texts.items()], "doc_id long, text string")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in spans.without_repeated_spans(table).collect()}
    assert found == without_repeats(texts)


def word_distance_at_most_one(a: list[bytes], b: list[bytes]) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:] if len(b) - len(a) < 2 else False


def test_similar_lines_match_all_pairs(docs, empty):
    lines = [(d, i, line.encode().lower().split()) for d, text, *_ in sorted(corpus(), key=lambda r: r[0]) for i, line in enumerate((text or "").split("\n"))]
    expected = {
        (d, i) for k, (d, i, w) in enumerate(lines)
        if w and any(w == x or (min(len(w), len(x)) >= 8 and word_distance_at_most_one(w, x)) for _, _, x in lines[:k])
    }
    found = repeated_lines(docs).collect()
    assert {(r.doc_id, r.line_no) for r in found} == expected and expected
    assert all((r.first_doc_id, r.first_line_no) < (r.doc_id, r.line_no) for r in found)
    kept = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert kept[1] is None and kept[100] == "" and kept[58] == "tail\n\n\n"
    assert repeated_lines(empty).count() == 0


def test_lines_with_a_moved_word_stay(spark):
    base, row = words(7, 12), ["0"] * 8
    lines = [base, base[:2] + base[3:9] + [base[2]] + base[9:], base[:5] + base[6:], base[1:], base[:4] + ["changed"] + base[5:]]
    lines += [row[:i] + ["1"] + row[i:] for i in (1, 3, 5)]
    expected = {i for i, a in enumerate(lines) if any(word_distance_at_most_one(a, b) for b in lines[:i])}
    table = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    assert {r.doc_id for r in repeated_lines(table).collect()} == expected == {2, 3, 4}


def test_pairs_of_lines_are_confirmed_on_their_words():
    line = words(8, 9)
    for i in range(9):
        left_out, replaced = line[:i] + line[i + 1:], line[:i] + ["new"] + line[i + 1:]
        assert all(one_word_apart(a, b) and one_word_apart(b, a) for a, b in [(line, left_out), (line, replaced)])
        assert not one_word_apart(left_out, replaced[::-1]) and not one_word_apart(line[1:] + line[:1], line)


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return {n: os.path.join(folder, n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json")}


def encoded(path: str, text: str | None, end_id: int) -> bytes:
    from tokenizers import Tokenizer

    return np.array(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [end_id], "<u4").tobytes()


def test_sketches_take_less_memory_than_their_minima():
    minima = np.random.default_rng(5).integers(0, 1 << 32, (8192, 300), dtype=np.uint32)
    _sketches(minima[:, :1])  # modules that are loaded on first use count as memory, too
    tracemalloc.start()
    try:
        sketches = _sketches(minima)
        assert tracemalloc.get_traced_memory()[1] < minima.nbytes
    finally:
        tracemalloc.stop()
    assert len(sketches) == 300 and {len(s) for s in sketches} == {128}


def test_words_are_remembered_without_the_stops_after_them(tokenizers):
    import pyarrow as pa
    from tokenizers import Tokenizer

    texts = ["a word, a word. A word: word; word! word?", "don't.stop,now", " x<|endoftext|>.y\n\n b,", "two  blanks.\tand, tabs ", None]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        definition = read_tokenizer(tokenizers[name])
        encoder, library = WordEncoder(definition), Tokenizer.from_str(definition)
        ids, begins = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(begins, begins[1:])] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    encoder = WordEncoder(read_tokenizer(tokenizers["byte_bpe_50k.json"]))
    encoder.encode(pa.array([" word, word. word: word; word! word?"]))
    assert len(encoder.begins) == 7


def test_token_files_give_back_all_ids_in_order(spark, docs, empty, tokenizers):
    path, start = fresh_work_dir(spark, "token-files"), 0
    write_token_files(docs, path, read_tokenizer(tokenizers["byte_bpe_50k.json"]), end_id=0)
    found = {r.doc_id: (r.start, bytes(r.ids)) for r in read_token_files(spark, path).collect()}
    for doc_id, text, *_ in sorted(corpus(), key=lambda r: r[0]):
        ids = encoded(tokenizers["byte_bpe_50k.json"], text, 0)
        assert found[doc_id] == (start, ids)
        start += len(ids) // 4
    path = fresh_work_dir(spark, "token-files")
    write_token_files(empty, path, read_tokenizer(tokenizers["byte_bpe_50k.json"]), end_id=0)
    assert read_token_files(spark, path).count() == 0


def test_code_lengths_are_limited_and_fill_the_code_space():
    lengths = code_lengths(np.array([2 ** min(i, 50) for i in range(60)]))
    assert lengths.max() <= LONGEST_CODE and sum(2.0 ** -lengths) == 1
    assert sorted(code_lengths(np.array([5, 9, 12, 13, 16, 45]))) == [1, 3, 3, 3, 4, 4]


def test_packed_pieces_cover_every_id_once(docs, empty, tokenizers):
    definition, pieces = read_tokenizer(tokenizers["word_bpe_49k.json"]), defaultdict(list)
    rows = packed_pieces(docs, definition, end_id=2, capacity=256).collect()
    for r in rows:
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
    for doc_id, text, *_ in corpus():
        assert b"".join(ids for _, ids in sorted(pieces[doc_id])) == encoded(tokenizers["word_bpe_49k.json"], text, 2)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0
    assert packed_pieces(empty, definition, end_id=2).count() == 0


def test_packing_never_pads():
    for seed in range(20):
        sizes = [random.Random(seed).randint(1, 300) for _ in range(seed * 3)]
        covered = Counter()
        for sequence in pack(sizes, 64):
            total = sum(n for _, _, n in sequence)
            assert total <= 64 and total & (total - 1) == 0
            covered.update((i, j) for i, start, n in sequence for j in range(start, start + n))
        assert covered == Counter((i, j) for i, n in enumerate(sizes) for j in range(n))


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = [list(map(float, v)) for v in draw.standard_normal((300, 8))]
    rows = list(enumerate(vectors)) + [(300 + i, vectors[7]) for i in range(9)]
    odd = [(400, None), (401, [0.0] * 8), (402, [None] + [1.0] * 7), (403, [float("nan")] * 8), (404, [float("inf")] + [0.0] * 7)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in nearest(table, table.filter("vec_id % 7 = 0 or vec_id >= 400"), k=5).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    ids, units = np.array([r[0] for r in rows]), np.array([np.float32(r[1]) for r in rows], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    for query in ids[ids % 7 == 0]:
        scores = (units @ units[ids == query][0]).round(12)
        assert found.pop(query) == [i for i in ids[np.lexsort((ids, -scores))] if i != query][:5]
    assert not found
    assert nearest(table.limit(0), table, k=5).count() == 0


def test_classifiers_learn_from_training_labels_only(spark):
    rows, labels = [], []
    for i in range(600):
        text = words(1000 + i, 60)
        toxic, poor = i % 4 == 0, i % 3 == 0
        if toxic:
            text[10], text[30] = "grobnik", "zlodrag"  # made-up insults
        rows.append((i, " ".join(w + "!!" if poor else w for w in text)))
        trained = zlib.crc32(str(i).encode()) % 5 != 0
        # Labels that must not be learnt from are wrong here.
        labels.append((i, int(toxic == trained), int(poor != trained)))
    docs = spark.createDataFrame(rows + [(9000, None), (9001, "")], "doc_id long, text string")
    table = spark.createDataFrame(labels + [(9000, None, None)], "doc_id long, toxic int, quality int")
    toxicity = {r.doc_id: r.score for r in toxicity_scores(docs, table).collect()}
    quality = {r.doc_id: r.score for r in quality_scores(docs, table).collect()}
    assert len(toxicity) == len(quality) == 602 and all(0 <= s <= 1 for s in [*toxicity.values(), *quality.values()])
    assert sum((toxicity[i] >= 0.5) == (i % 4 == 0) for i in range(600)) > 570
    assert sum((quality[i] >= 0.5) == (i % 3 != 0) for i in range(600)) > 590
    assert toxicity_scores(docs, table.limit(0)).count() == quality_scores(docs, table.limit(0)).count() == 602
    assert toxicity_scores(docs.limit(0), table).count() == quality_scores(docs.limit(0), table).count() == 0
