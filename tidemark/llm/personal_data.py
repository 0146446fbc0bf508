"""Finding e-mail addresses, IP addresses, card and phone numbers in whole texts.

Strict patterns give base spans, which always stay.  Looser patterns propose
more: addresses written with "[at]" and "[dot]", numbers without a country code
or with unusual separators, IPv6 addresses.  Whether such a candidate counts is
learnt without labels.  Five labelers vote for, against or not at all on every
span: its form, its digits, a gazetteer (domains, calling codes, card issuers),
the words before it and the characters next to it.  Expectation-maximisation
over how often each combination of votes occurs estimates how reliable each
labeler is, and so how likely each combination is right.  A logistic regression
on votes and surface features learns from those estimates and decides.

Only counts of combinations reach Spark's driver; there are at most 62,208.

Null and empty texts have no spans.  Repeated rows are treated alike.  An empty
table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.worktables import stored

KINDS = ("email", "ip", "card", "phone")
LABELERS, SHAPES = 5, 6
COMBINATIONS = 3 ** LABELERS << SHAPES
AGAINST, ABSTAINS, FOR = 0, 1, 2

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A quad can only begin where a run of digits begins.
QUAD = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

SPELT_AT = re.compile(r" ?[\[({] ?(?:at|AT) ?[\])}] ?| at (?=[A-Za-z0-9-]+ dot )")
SPELT_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:(?: ?[\[({] ?(?:dot|DOT) ?[\])}] ?| dot |\.)[A-Za-z0-9-]+)+")
HEX_GROUPS = re.compile(r"(?<![0-9A-Za-z:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])")
DIGIT_GROUPS = re.compile(r"(?<![0-9A-Za-z.,+-])\(?[0-9]{2,6}\)?(?:[ ./_-]{1,2}[0-9]{2,6}){1,5}(?![0-9A-Za-z])")

DOMAINS = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "it", "nl", "ch", "at", "eu", "us", "ca"}
CALLING_CODES = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "36", "39", "40", "41", "43", "44", "45", "46", "47", "48", "49",
                 "5", "6", "81", "82", "84", "86", "9")
CARD_ISSUERS = ("4", "51", "52", "53", "54", "55", "22", "23", "24", "25", "26", "27", "34", "37", "35", "36", "38", "60", "62", "65")
WORDS_BEFORE = {
    "email": r"mail|contact|write|reach|kontakt|correo|courriel", "ip": r"\bip|address|server|host|client|dirección|adresse",
    "card": r"card|visa|master|amex|credit|debit|karte|carte|tarjeta", "phone": r"phone|\btel|call|mobile|cell|fax|ring|telefon|tél|móvil",
}
OTHER_WORDS = r"isbn|issn|version|order|invoice|page|figure|section|date|born|year|total|score|http|serial|\bno\.|\bid\b"
CONTEXT = {kind: re.compile(f"({words})|{OTHER_WORDS}", re.IGNORECASE) for kind, words in WORDS_BEFORE.items()}


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * d - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def only_digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _emails(text: str, marks: re.Pattern, domain: re.Pattern | None = None) -> Iterator[tuple[int, int]]:
    """Addresses around each mark: the run of address characters before it, and the domain in or after it."""
    free = 0
    for mark in marks.finditer(text):
        whole = domain.match(text, mark.end()) if domain else mark
        before = text[free:mark.start()]
        size = len(before) - len(before.rstrip(LOCAL))
        if whole and size:
            yield mark.start() - size, whole.end()
        free = whole.end() if whole and size else mark.start() + 1


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (its place in ``KINDS``) and end of all strict matches, in that order."""
    found = [(a, 0, b) for a, b in _emails(text, AT_DOMAIN)] if "@" in text else []
    if re.search("[0-9]", text):
        if re.search(r"[0-9]\.[0-9]", text):
            found += [(m.start(), 1, m.end()) for m in QUAD.finditer(text)
                      if all(len(part) < 4 and int(part) < 256 for part in (p.lstrip("0") or "0" for p in m[0].split(".")))]
        for m in CARD.finditer(text):
            if 12 <= m.end() - m.start() <= 37 and 12 <= len(digits := only_digits(m[0])) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(only_digits(m[0])) <= 15]
    return sorted(found)


def proposed_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, kind and end of looser matches, which need a decision."""
    yield from ((a, 0, b) for a, b in _emails(text, SPELT_AT, SPELT_DOMAIN))
    if re.search(":[0-9A-Fa-f]{0,4}:", text):
        yield from ((m.start(), 1, m.end()) for m in HEX_GROUPS.finditer(text))
    if re.search("[0-9]", text):
        for m in DIGIT_GROUPS.finditer(text):
            n = len(only_digits(m[0]))
            if 7 <= n <= 19:
                yield m.start(), 3 if n < 12 else 2, m.end()


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with overlapping ones joined."""
    out = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _vote(holds: bool | None) -> int:
    return ABSTAINS if holds is None else FOR if holds else AGAINST


def combination(text: str, start: int, kind: int, end: int) -> int:
    """The votes of all labelers and the surface features of a span, as one number below ``COMBINATIONS``."""
    span, digits = text[start:end], only_digits(text[start:end])
    if kind == 0:
        form = True if "@" in span or re.search(r"[\[({]", span) else None
        listed = re.split(r"[^A-Za-z0-9-]+", span)[-1].lower() in DOMAINS
    elif kind == 1:
        groups = span.split(":")
        form = "." in span or "::" in span or len(groups) == 8
        listed = 0 < int(span.split(".")[0][-3:]) < 224 if "." in span else bool(re.match("(?i)[23f]", span))
    elif kind == 2:
        form, listed = passes_luhn(digits), digits.startswith(CARD_ISSUERS)
    else:
        date = re.fullmatch(r"(?:19|20)?[0-9]{2}[ ./-][0-9]{2}[ ./-](?:19|20)?[0-9]{2}|(?:19|20)[0-9]{2}[ ./-]+(?:19|20)[0-9]{2}", span)
        form = False if date else True if re.match(r"\+|00|\(?0[1-9]|\(", span) else None
        listed = (digits.lstrip("0").startswith(CALLING_CODES) if re.match(r"\+|00", span) else None)
    varied = len(set(digits)) > 2 if kind > 1 else None
    near = list(CONTEXT[KINDS[kind]].finditer(text[max(0, start - 40):start]))
    spoken = bool(near[-1][1]) if near else None
    glued = text[start - 1:start].isalnum() or text[end:end + 1].isalnum()
    code = 0
    for holds in (form, listed, varied, spoken, not glued):
        code = 3 * code + _vote(holds)
    for bit in ("(" in span, " " in span, "-" in span, "." in span, len(span) > 15, text[start - 1:start] in tuple("=:\"'")):
        code = 2 * code + bit
    return code


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text in batch.column("text"):
            text = text.as_py() or ""
            base = base_spans(text)
            rows = [(start, kind, end, True) for start, kind, end in base]
            free, taken = 0, merged([(start, end) for start, _, end in base])
            ends = [end for _, end in taken]
            for start, kind, end in sorted(proposed_spans(text), key=lambda s: (s[0], -s[2])):
                at = bisect_right(ends, start)
                if start >= free and (at == len(taken) or taken[at][0] >= end):
                    rows.append((start, kind, end, False))
                    free = end
            out.append([{"start": a, "kind": k, "end": b, "base": base, "code": k * COMBINATIONS + combination(text, a, k, b)}
                        for a, k, b, base in sorted(rows)])
        kind = pa.list_(pa.struct({"start": pa.int32(), "kind": pa.int32(), "end": pa.int32(), "base": pa.bool_(), "code": pa.int32()}))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, kind)], names=["doc_id", "candidates"])


def estimated_truth(votes: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """How likely each combination of votes is right, by expectation-maximisation over all spans of a kind."""
    leaning = np.array([[3.0, 2.0, 1.0], [1.0, 2.0, 3.0]])  # a labeler is taken to be better than chance until counts say otherwise
    right = 1 / (1 + np.exp(-(votes - 1.0).sum(axis=1)))
    for _ in range(steps):
        logs = []
        for weight, prior in zip((counts * (1 - right), counts * right), leaning):
            seen = prior + np.array([np.bincount(column, weight, 3) for column in votes.T])
            shares = np.log(seen / seen.sum(axis=1, keepdims=True))
            logs.append(np.log(weight.sum() + 1) + shares[np.arange(votes.shape[1]), votes].sum(axis=1))
        right = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return right


def features(codes: np.ndarray) -> np.ndarray:
    """Per combination: its kind, the votes for and against, and the surface features, all 0 or 1."""
    votes = codes[:, None] % COMBINATIONS >> SHAPES
    votes = votes // 3 ** np.arange(LABELERS)[::-1] % 3
    kinds = codes[:, None] // COMBINATIONS == np.arange(len(KINDS))
    return np.concatenate([kinds, votes == FOR, votes == AGAINST, codes[:, None] >> np.arange(SHAPES) & 1], axis=1).astype(float)


def fitted_weights(x: np.ndarray, right: np.ndarray, counts: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Logistic regression on uncertain labels, by Newton's method; counts weigh by their logarithm."""
    counts, weights = np.log1p(counts), np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (right - p)) - ridge * weights
        weights += np.linalg.solve((x.T * (counts * p * (1 - p) + 1e-9)) @ x + ridge * np.eye(len(weights)), slope)
    return weights


def span_scores(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The final classifier's score of every possible combination, learnt from how often each occurs."""
    right = np.zeros(len(codes))
    for kind in range(len(KINDS)):
        own = np.flatnonzero(codes // COMBINATIONS == kind)
        if len(own):
            votes = (codes[own] % COMBINATIONS >> SHAPES)[:, None] // 3 ** np.arange(LABELERS)[::-1] % 3
            right[own] = estimated_truth(votes, counts[own])
    weights = fitted_weights(features(codes), right, counts.astype(float))
    return 1 / (1 + np.exp(-np.clip(features(np.arange(len(KINDS) * COMBINATIONS)) @ weights, -30, 30)))


def _decided(batches: Iterator[pa.RecordBatch], scores: np.ndarray, least_score: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column("candidates")
        start, kind, end, base, code = spans.flatten().flatten()
        score = scores[code.to_numpy()]
        kept = base.to_numpy(zero_copy_only=False) | (score >= least_score)
        sizes = spans.value_lengths().to_numpy()
        before = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], np.cumsum(sizes)])]
        rows = pa.StructArray.from_arrays(
            [start, end, pa.array(KINDS).take(kind), base, pa.array(score)], names=["start", "end", "kind", "base", "score"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(before, pa.int32()), rows.filter(pa.array(kept)))], names=["doc_id", "spans"])


def personal_data(docs: DataFrame, least_score: float = 0.8) -> DataFrame:
    """Per row: ``doc_id`` and ``spans``, an array of ``start``, ``end`` (code points), ``kind``, ``base`` and ``score``.

    Strict matches have ``base`` set; others are there if they score at least ``least_score``.
    """
    found = stored(docs.select("doc_id", "text").mapInArrow(
        _candidates, "doc_id long, candidates array<struct<start int, kind int, end int, base boolean, code int>>"), "personal-data")
    seen = found.select(F.explode("candidates.code").alias("code")).groupBy("code").count().collect()  # at most 62,208 combinations
    codes, counts = np.array([r.code for r in seen], np.int64), np.array([r["count"] for r in seen], np.int64)
    scores = span_scores(codes, counts)
    return found.mapInArrow(
        lambda batches: _decided(batches, scores, least_score),
        "doc_id long, spans array<struct<start int, end int, kind string, base boolean, score double>>")
