"""Token alignment against an alignment of whole texts, byte by byte.

All texts are made up for the tests.
"""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from featurecast.llm import alignment

TEXTS = [
    "The quick brown fox, unbelievably quick.", "The quick brown fox, unbelievably quick.", None, "", " ", "  two  spaces ", " lead", "trail ",
    "line\nbreak\n\n next\t tab   odd space", "<|endoftext|> and <s> are plain text </s>", "日本語 ½ é é 🙂 x\u0000y", "a▁b is not spelled out",
    "x" * 5000, "ab " * 2000, "don't 12345 km/h!!! ...", "\u001c odd \u001c control",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def expected(texts, files):
    """(tokens of A, tokens of B, groups, links) of each text, encoded as a whole."""
    tokenizer, pieces = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    tokenizer.encode_special_tokens = True
    symbols = alignment.byte_symbols()
    for text in texts:
        a = tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        spelled_a = [bytes(symbols[c] for c in tokenizer.id_to_token(i)) for i in a]
        spelled_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or {b"".join(spelled_a), b"".join(spelled_b)} != {f" {text}".encode()}:
            yield 0, 0, "", []
            continue
        at_a, at_b = ([k for k, part in enumerate(parts) for _ in part] for parts in (spelled_a, spelled_b))
        links = list(dict.fromkeys(zip(at_a, at_b)))
        cuts = [0, *(k for k in range(1, len(at_a)) if at_a[k - 1] != at_a[k] and at_b[k - 1] != at_b[k]), len(at_a)]
        groups = []
        for first, end in zip(cuts, cuts[1:]):
            groups.append("|".join(",".join(str(ids[k]) for k in dict.fromkeys(at[first:end])) for ids, at in ((a, at_a), (b, at_b))))
        yield len(a), len(b), ";".join(groups), [(a[i], b[j]) for i, j in links]


def test_alignment_matches_whole_texts(spark, files):
    documents = spark.createDataFrame([(k, t, 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, pairs int").repartition(3)
    aligned = alignment.align_tokens(documents, *files)
    want = list(expected(TEXTS, files))
    counts = Counter(pair for *_, links in want for pair in set(links))
    best = {a: max(n for (other, _), n in counts.items() if other == a) for a, _ in counts}
    rows = {r.doc_id: r for r in alignment.with_link_support(spark, aligned).collect()}
    for k, (n_a, n_b, groups, links) in enumerate(want):
        row = rows[k]
        assert (row.n_a, row.n_b, row.groups, row.n_links) == (n_a, n_b, groups, len(links)), TEXTS[k]
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
        assert row.n_best == sum(counts[pair] == best[pair[0]] for pair in links)
        assert row.count_sum == sum(counts[pair] for pair in links)


def test_repeated_ids_stay_apart_and_empty_tables_give_none(spark, files):
    documents = spark.createDataFrame([(None, "one text"), (None, "one text"), (7, "other"), (7, None)], "doc_id long, text string")
    found = alignment.with_link_support(spark, alignment.align_tokens(documents, *files))
    assert sorted((r.doc_id or 0, r.n_a > 0) for r in found.collect()) == [(0, True), (0, True), (7, False), (7, True)]
    assert alignment.with_link_support(spark, alignment.align_tokens(documents.where(F.lit(False)), *files)).count() == 0
