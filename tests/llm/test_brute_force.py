"""Text operators against plain restatements of their rules.

All texts, names, addresses and numbers are made up for the tests.
"""

import random
import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from featurecast.llm import decontamination, line_quality, personal_data

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(d) for d in re.sub("[^0-9]", "", value)]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def places(text):
    """Base spans of a text by start, then kind."""
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, form) in enumerate(KINDS.items()) for m in re.finditer(form, text) if is_valid(kind, m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


@pytest.fixture(scope="module")
def private_texts():
    """Texts of fragments that touch and overlap in every way, one with thousands of addresses, and empty ones."""
    rng = random.Random(11)
    parts = ["a.b@c.de", "x@y", "10.0.0.7", "300.1.2.3", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (212) 555-0100", "+49", "@", ".", "-", " ", " ", "é", "𝄞", "\n", "12345", "id", "+", "0"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(400)]
    return [*texts, " ".join(f"𝄞 host 10.{k % 300}.3.{k % 7}" for k in range(5000)), "", None]


def test_personal_data_matches_a_plain_search(spark, private_texts):
    docs = spark.createDataFrame(list(enumerate(private_texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark, docs).collect()}
    for doc_id, text in enumerate(private_texts):
        want, row = places(text or ""), found[doc_id]
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(w[0] == kind for w in want) for kind in KINDS]
        assert row.base_sha256 == sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in want).encode()).hexdigest(), text


def test_masks_cover_exactly_the_spans_found(spark, private_texts):
    docs = spark.createDataFrame(list(enumerate(private_texts)), "doc_id long, text string")
    spans = {r.doc_id: [s.split(":") for s in r.spans.split(",") if s] for r in personal_data.find_personal_data(spark, docs).collect()}
    for row in personal_data.mask_personal_data(spark, docs).collect():
        text, out, at = private_texts[row.doc_id], [], 0
        for kind, start, end in spans[row.doc_id]:
            if int(start) >= at:
                out += [text[at : int(start)], f"<{kind.upper()}>"]
            at = max(at, int(end))
        assert row.text == (None if text is None else "".join(out) + text[at:])


def test_no_documents_hold_no_personal_data(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, key string, base int")
    assert personal_data.find_personal_data(spark, docs).count() == 0
    assert personal_data.mask_personal_data(spark, docs).columns == docs.columns


def test_changed_copies_leak_up_to_the_threshold(spark):
    rng = random.Random(4)
    items = [[f"q{k}w{j}" for j in range(rng.randrange(5, 40))] for k in range(12)]
    rows, want = [], {}
    for doc_id in range(150):
        item = rng.randrange(len(items))
        copy = list(items[item])
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}x"
        windows = range(len(copy) - 4)
        same = sum(copy[k : k + 5] == items[item][k : k + 5] for k in windows)
        want[doc_id] = [item] if 100 * same >= 75 * len(windows) or same >= 16 else []
        rows.append((doc_id, " ".join(f"d{doc_id}f{k}" for k in range(9)) + " " + " ".join(copy) + " end"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = {r.doc_id: r.item_ids for r in decontamination.contaminated_items(spark, docs, benchmark).collect()}
    assert found == want and 20 < sum(map(bool, want.values())) < 140


def test_items_too_short_for_a_window(spark):
    rows = [(1, "they asked: who wrote Hamlet? nobody knew"), (2, "who wrote it"), (3, "Good morning!"), (4, "good morning to you all"), (5, "PARIS"), (6, "in Paris"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(10, "Who wrote Hamlet?"), (11, "good morning"), (12, "Paris"), (13, " "), (14, None)], "item_id long, text string")
    found = {r.doc_id: r.item_ids for r in decontamination.contaminated_items(spark, docs, items).collect()}
    assert found == {1: [10], 2: [], 3: [11], 4: [], 5: [12], 6: [], 7: []}


def test_line_counts_match_a_plain_count(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices(["a ", "b ", "c# ", "\n", "\t", "é|", " ", " "], k=rng.randrange(120))) for _ in range(200)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in line_quality.apply_quality_rules(docs, line_quality.fit_line_model([], np.empty(0))).collect()}
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        again = {k + j for k, window in enumerate(windows) if windows.count(window) > 1 for j in range(8)}
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words)) and not (row.base_failed and row.kept)


def test_line_labels_are_the_best_of_all_sequences():
    rng = np.random.default_rng(2)
    for _ in range(60):
        model = line_quality.LineModel(rng.normal(size=line_quality.FEATURES), rng.normal(size=(2, 2)))
        lines = rng.integers(0, 1 << line_quality.FEATURES, rng.integers(1, 8))
        scores = [sum(w for bit, w in enumerate(model.weights) if line >> bit & 1) for line in lines]

        def total(labels):
            return sum(s for s, label in zip(scores, labels) if label) + sum(model.pairs[a, b] for a, b in zip(labels, labels[1:]))

        best = max(product((0, 1), repeat=len(lines)), key=total)
        assert model.content(lines).tolist() == list(map(bool, best))
