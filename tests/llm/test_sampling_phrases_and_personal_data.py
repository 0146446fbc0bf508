"""Target sampling, collocations and personal data against plain Python.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidemark.llm.personal_data import KINDS, base_spans, estimated_truth, personal_data
from tidemark.llm.phrases import FrequentRuns, collocations
from tidemark.llm.resampling import crc32_of_ranges, resampled

SCHEMA = "doc_id long, text string, lang string, score string"
ODD = [None, "", " \n.,", "Ünï-code Ünï-code", "one", "x" * 700 + " tail"]


def corpus(seed: int = 0, n: int = 60) -> list[tuple]:
    r = random.Random(seed)
    words = ["the", "The", "of", "red", "fox", "New", "York", "city", "7", "é"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n"]
    texts = ODD + ["".join(w + r.choice(marks) for w in r.choices(words, range(1, 11), k=r.randrange(80))) for _ in range(n)]
    rows = [(i, t, [None, "en", "und", "de"][i % 4], "clash") for i, t in enumerate(texts)]
    return rows + rows[-3:] + [(None, texts[-1], "en", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_column_wise_crcs_equal_the_standard_ones():
    data = np.frombuffer(random.Random(1).randbytes(3000), np.uint8)
    starts, sizes = np.array([0, 5, 9, 100, 2, 0]), np.array([3, 3, 0, 700, 17, 3000])
    assert crc32_of_ranges(data, starts, sizes).tolist() == [zlib.crc32(data[a:a + n]) for a, n in zip(starts, sizes)]


def bag(text: str | None) -> tuple[int, list[int]]:
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    grams = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(g.encode()) % 10_000 for g in grams]


def plain_sample(rows: list[tuple], target: list[str], percent: int, least: int) -> list[tuple]:
    s, t = Counter(), Counter(b for text in target for b in bag(text)[1])
    for _, text, *_ in rows:
        s.update(bag(text)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    out = []
    for doc_id, text, *_ in rows:
        n, grams = bag(text)
        weight = sum(gain[g] for g in grams) // len(grams) if grams else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append((doc_id, len(grams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), n >= least))
    order = sorted((r for r in out if r[4]), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    drawn = len(order) * percent // 100
    ranks = [(*r[:4], i + 1 if i < drawn else None) for i, r in enumerate(order)]
    return ranks + [(*r[:4], None) for r in out if not r[4]]


def test_target_sample_matches_plain_scores_and_ranks(spark, docs, empty):
    target = ["red fox in New York", "the red fox", None]
    table = spark.createDataFrame([(t,) for t in target], "text string")
    for percent, least in ((25, 20), (100, 0)):
        got = Counter(tuple(r) for r in resampled(docs, table, percent, least).collect())
        assert got == Counter(plain_sample(corpus(), target, percent, least))
    assert resampled(empty, table).count() == 0
    assert resampled(docs, empty).count() == len(corpus())


def plain_collocations(rows: list[tuple], least: int, share: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(" ".join(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if a >= least and " " in p}
        scored = []
        for phrase, a in candidates.items():
            words = phrase.split(" ")
            if any(f" {phrase} " in f" {p} " and p != phrase and 100 * b >= share * a for p, b in candidates.items()):
                continue
            cuts = [(found[" ".join(words[:k])], found[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * total[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, phrase.encode(), (phrase, a, l, r, total[lang], score)))
        out += [(lang, i + 1, *row[3]) for i, row in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("least, share, top", [(3, 100, 2000), (5, 60, 4)])
def test_collocations_match_plain_counting(docs, empty, least, share, top):
    got = collocations(docs, least=least, share=share, top=top)
    assert sorted(tuple(r) for r in got.collect()) == plain_collocations(corpus(), least, share, top)
    assert collocations(empty).count() == 0


def test_a_full_bit_map_lets_all_runs_through_and_phrases_stay_exact(docs, monkeypatch):
    monkeypatch.setattr(FrequentRuns, "may_hold", lambda self, prints: np.ones(len(prints), bool))
    import tidemark.llm.phrases as module

    # Fingerprints of three bits: most phrases share theirs with others.
    monkeypatch.setattr(module, "mixed", lambda x, mixed=module.mixed: mixed(x) & np.uint64(7))
    assert sorted(tuple(r) for r in collocations(docs, least=4).collect()) == plain_collocations(corpus(), 4, 100, 2000)


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    rules = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    )
    return sorted((m.start(), k, m.end()) for k, (p, holds) in enumerate(rules) for m in re.finditer(p, text) if holds(m))


def test_base_spans_equal_plain_patterns():
    r = random.Random(5)
    parts = ["1", "12", "255", "300", "1.2", "a", "x.y", "é", ".", "@", "@", " ", "-", "+", "(", ")", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    for _ in range(5000):
        text = "".join(r.choices(parts, k=r.randrange(30)))
        assert base_spans(text) == plain_spans(text), text
    for text in ("9" * 200_000, "a" * 200_000 + "@", "@x.y " * 50_000, "1." * 100_000):  # no step is quadratic in the text
        base_spans(text)


def test_personal_data_keeps_base_spans_and_adds_likely_ones(spark, empty):
    texts = [None, "", "mail jo@example.com or 10.0.0.7", "é call +49 30 1234567 now", "card 4111 1111 1111 1111.", "at 12:30:45 on 2024-01-15"]
    texts += [f"Please write to user{i} [at] mail{i}.com today; phone (030) 555-{1000 + i}" for i in range(30)]
    texts += [f"ISBN 978{i:02d}-12-3456 on page 2020 2021" for i in range(30)]
    rows = spark.createDataFrame([(i, t, None, "clash") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.spans for r in personal_data(rows).collect()}
    assert sorted(found) == list(range(len(texts)))
    for i, text in enumerate(texts):
        assert [(s.start, KINDS.index(s.kind), s.end) for s in found[i] if s.base] == plain_spans(text or "")
    added = [(texts[i][s.start:s.end], s.kind) for i, spans in found.items() for s in spans if not s.base]
    assert ("user7 [at] mail7.com", "email") in added and ("(030) 555-1007", "phone") in added
    assert not any(found[i] for i in (0, 1, 5)) and not any(found[i] for i in range(len(texts) - 30, len(texts)))
    assert personal_data(empty).count() == 0


def test_estimates_trust_labelers_that_agree():
    """Three labelers agree with the truth nine times in ten, the fourth is a coin."""
    r = np.random.default_rng(3)
    truth = r.random(4000) < 0.3
    votes = np.stack([np.where(r.random(4000) < p, truth, ~truth) * 2 for p in (0.9, 0.9, 0.9, 0.5)], axis=1)
    combinations, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    right = estimated_truth(combinations, counts)
    assert ((right[place.ravel()] > 0.5) == truth).mean() > 0.95
