"""Text corpus operators against brute force, exact round trips and held-out rows.

All texts, names and numbers are made up for the tests.
"""

import os
import random
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurecast.llm import decontamination, language, line_quality, near_duplicates, personal_data, pieces, quality, repeated_passages, token_files
from featurecast.llm.tables import components

SCHEMA = "doc_id long, text string, component string, ranges int"  # the last two clash with names used inside


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(rng, count, size=400):
    return [f"w{rng.randrange(size)}x" for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    """Near copies, shared passages, repeats, and NULL, blank and odd texts."""
    rng = random.Random(3)
    base = [words(rng, 80) for _ in range(6)]
    rows = [" ".join(b) for b in base]
    for b in base:
        for edits in (1, 2, 3, 5):
            copy = list(b)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(999)}"
            rows.append(" ".join(copy))
    passage = " ".join(words(rng, 30))
    rows += [" ".join([*words(rng, 20), passage, *words(rng, 20)]) for _ in range(4)]
    rows += [rows[0], passage + " " + passage, "ab" * 300, "é" * 150 + " x" + "é" * 150, "a b c", "A B C", "", " \n\t ", None, None, "日本 ½\x00  \n x", "1 2 3 4 5"]
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(k, t, "c", 1) for k, t in enumerate(texts)], SCHEMA).repartition(5)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(spark, documents, texts):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", text.lower()) if text else []
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(spark, documents).collect()}
    assert found == {k: (len(sets[k]), group[k], group[k] == k) for k in range(len(texts))}
    kept = near_duplicates.one_of_each(spark, documents)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == set(group)
    assert near_duplicates.near_duplicates(spark, empty(spark)).count() == 0


def test_large_families_are_compared_in_blocks(spark, documents, monkeypatch):
    want = sorted(near_duplicates.near_duplicates(spark, documents).collect())
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    assert sorted(near_duplicates.near_duplicates(spark, documents).collect()) == want


def test_rows_without_or_with_equal_ids(spark):
    rows = [(None, "a b c d e f", None, None), (7, "a b c d e f", None, None), (7, "a b c d e f", None, None), (7, "q r s", None, None), (9, "q r s", None, None)]
    found = near_duplicates.near_duplicates(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in found) == [(-1, -1, True), (7, 7, True), (7, 7, True), (7, 7, True), (9, 7, False)]


def test_shingle_sets_are_shuffled_for_one_join_and_the_comparison(spark, documents, monkeypatch):
    plans = {}

    def recorded(session, links, name):
        explain = session._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString
        plans[name] = explain(links._jdf.queryExecution(), "formatted")
        return components(session, links, name)

    monkeypatch.setattr(near_duplicates, "components", recorded)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        near_duplicates.near_duplicates(spark, documents)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moved = re.findall(r"\) Exchange *\nInput \[\d+\]: \[(.*)\]", plans["links"])
    assert sum("shingles" in columns for columns in moved) == 2


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(500, k) for k in range(501, 540)] + [(3, 3)]
    found = {r.id: r.component for r in components(spark, spark.createDataFrame(links, "a long, b long"), "test").collect()}
    assert found == {**dict.fromkeys(range(100, 141), 100), **dict.fromkeys(range(500, 540), 500)}


def test_repeated_passages_match_every_window(spark, documents, texts):
    seen, want = set(), {}
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\x01" * 100
            seen.add(data[at : at + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[doc_id] = (len(data), sum(gone), len(re.findall(b"\x01+", gone)), sha256(kept).hexdigest(), kept)
    found = repeated_passages.remove_repeated_passages(spark, documents).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in found} == want
    assert repeated_passages.remove_repeated_passages(spark, empty(spark)).count() == 0


def test_token_files_hold_the_tokenizer_ids(spark, documents, texts, scratch):
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    token_files.write_token_files(spark, documents, scratch + "/out", path, 2)
    tokenizer, start, want = Tokenizer.from_file(path), 0, {}
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want[doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids)
        start += len(ids)
    for seed in (None, 5):
        found = token_files.read_token_files(spark, scratch + "/out", with_ids=True, shuffle_seed=seed).collect()
        assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32, r.ids) for r in found} == want
    token_files.write_token_files(spark, empty(spark), scratch + "/none", path, 2)
    assert token_files.read_token_files(spark, scratch + "/none").count() == 0


def test_damaged_records_are_noticed():
    record = token_files.framed(5, np.arange(4, dtype="<u2"))
    assert [(d, ids.tolist()) for d, ids in token_files.parse_records(record * 2)] == [(5, [0, 1, 2, 3])] * 2
    for at in range(len(record)):
        with pytest.raises(Exception):
            list(token_files.parse_records(record[:at] + bytes([record[at] ^ 1]) + record[at + 1 :]))


def test_pieces_match_the_unigram_library(spark, documents, texts):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    path = vocabulary("piece_bpe_32k.model")
    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    proto.trainer_spec.model_type = 1  # the same vocabulary, segmented by best total score
    worst = min(p.score for p in proto.pieces if p.score > pieces.PLACEHOLDER_SCORE) - pieces.UNKNOWN_PENALTY
    for piece in proto.pieces:
        piece.score = max(piece.score, worst)
    library = SentencePieceProcessor(model_proto=proto.SerializeToString())
    found = {r.doc_id: r for r in pieces.round_trip(documents, path).collect()}
    assert {k: r.piece_ids for k, r in found.items()} == {k: library.encode(t or "") for k, t in enumerate(texts)}
    assert all(r.restored for r in found.values())
    assert {r.doc_id: r.n_tokens for r in pieces.count_pieces(documents, path).collect()} == {k: r.n_pieces for k, r in found.items()}
    decoded = pieces.decode_pieces(pieces.encode_pieces(documents, path), path)
    assert {r.doc_id: r.text for r in decoded.collect()} == {k: t or "" for k, t in enumerate(texts)}


QUESTION = "A farmer named Alice sells 12 apples to her neighbour and then walks 3 km back home before Alice counts the 12 coins again"


def test_leaks_with_other_names_and_numbers(spark):
    other = QUESTION.replace("Alice", "Robert").replace("12", "57").replace("km", "miles")
    mixed = QUESTION.replace("Alice", "Robert", 1).replace("12", "57", 1)  # one name stands for two
    rows = [(1, "so it goes: " + QUESTION + " and on"), (2, other), (3, mixed), (4, "nothing of this kind here"), (5, None), (6, ""), (None, QUESTION), (8, QUESTION[: len(QUESTION) // 3])]
    docs = spark.createDataFrame([(k, t, None, None) for k, t in rows], SCHEMA)
    items = spark.createDataFrame([(10, QUESTION), (10, QUESTION), (11, None), (12, "short"), (None, QUESTION)], "item_id long, text string")
    found = {r.doc_id: (r.contaminated, r.item_ids) for r in decontamination.contaminated_items(spark, docs, items).collect()}
    assert found == {1: (True, [10]), 2: (True, [10]), None: (True, [10]), **dict.fromkeys((3, 4, 5, 6, 8), (False, []))}
    assert sorted(r.doc_id for r in decontamination.without_leaks(spark, docs, items).collect()) == [3, 4, 5, 6, 8]
    assert decontamination.without_leaks(spark, docs, items.limit(0)).count() == len(rows)


def test_verbatim_leaks_of_items_full_of_names_or_in_capitals(spark):
    films, plain = "Who directed Pulp Fiction and Kill Bill?", "what is the usual colour of a ripe banana"
    rows = [(1, f"we asked: {films} and more"), (2, films.upper()), (3, f"so {plain.title()} then"), (4, plain.upper()), (5, "Who directed Jackie Brown and Death Proof?")]
    docs = spark.createDataFrame([(k, t, None, None) for k, t in rows], SCHEMA)
    items = spark.createDataFrame([(10, films), (11, plain)], "item_id long, text string")
    found = {r.doc_id: r.item_ids for r in decontamination.contaminated_items(spark, docs, items).collect()}
    assert found == {1: [10], 2: [10], 3: [11], 4: [11], 5: []}


def test_leaks_with_longer_names_split_numbers_and_added_words(spark):
    text = "yesterday morning Alice carried 12000 small stones over the bridge while Alice was singing an old song about rain"
    longer = text.replace("Alice", "Mary Ann").replace("12000", "15 000")
    more = text.replace("over the bridge", "over the narrow bridge")
    mixed = longer.replace("Mary Ann", "Robert", 1)  # one name stands for two
    rows = [(1, f"Suppose that {longer} again"), (2, more), (3, mixed), (4, text.replace("over the bridge", "over bridge"))]
    docs = spark.createDataFrame([(k, t, None, None) for k, t in rows], SCHEMA)
    items = spark.createDataFrame([(10, text)], "item_id long, text string")
    found = {r.doc_id: r.item_ids for r in decontamination.contaminated_items(spark, docs, items).collect()}
    assert found == {1: [10], 2: [10], 3: [], 4: [10]}


def test_personal_data_places_and_masks(spark):
    text = "é mail a.b@c.example.org, ip 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111, call +1 (212) 555-0100."
    docs = spark.createDataFrame([(1, text, None, None), (2, None, None, None), (3, "", None, None), (4, "9" * 5000 + " " + "a." * 5000, None, None)], SCHEMA)
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark, docs).collect()}
    want = []
    for kind, value in (("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0100")):
        want.append(f"{kind}:{text.index(value)}:{text.index(value) + len(value)}")
    assert found[1].spans == ",".join(want) and found[1].base_sha256 == sha256(found[1].spans.encode()).hexdigest()
    assert [found[k].spans for k in (2, 3, 4)] == ["", "", ""]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(spark, docs).collect()}
    assert masked[1] == "é mail <EMAIL>, ip <IP> not 10.0.0.256, card <CARD>, call <PHONE>." and masked[2] is None and masked[3] == ""


def test_contexts_reveal_identifiers_of_unknown_form(spark):
    rows = [(k, f"please open server address 10.20.30.{k} today", None, None) for k in range(40)]
    rows.append((99, "please open server address 10-20-30-199 today", None, None))
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[99] == "id:27:39" and all("id:" not in found[k] for k in range(40))


@pytest.mark.parametrize("seed", ["+1 (743) 555-38{:02}", "who{}@mail.example.org", "4111 1111 1111 1111"])
def test_every_fixed_kind_seeds_contexts(spark, seed):
    if seed.startswith("4"):
        luhn = [f"4111 1111 {k:04} {j:04}" for k in range(20) for j in range(10) if passes_luhn(f"41111111{k:04}{j:04}")]
        values = luhn[:20]
    else:
        values = [seed.format(k) for k in range(10, 30)]
    rows = [(k, f"you can reach me at {value} today", None, None) for k, value in enumerate(values)]
    rows.append((99, "you can reach me at 743-555-3824 today", None, None))
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[99] == "id:20:32" and all(found[k] and "id:" not in found[k] for k in range(20))


def test_identifiers_in_lists_and_long_ones_are_found_whole(spark):
    long = "7" * 300 + "x" * 300
    rows = [(k, f"please open server address 10.20.30.{k} today", None, None) for k in range(40)]
    rows.append((99, f"the server address 5551234 9876543, {long} due", None, None))
    found = {r.doc_id: r.text for r in personal_data.mask_personal_data(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[99] == "the server address <ID> <ID>, <ID> due"


def test_discovered_identifiers_vouch_for_further_contexts(spark):
    rows = [(k, f"please open server address 10.20.30.{k} today", None, None) for k in range(60)]
    rows += [(100 + k, f"the server address 55512{k:02} and the spare machine 55512{k:02} too", None, None) for k in range(12)]
    rows.append((200, "a spare machine 6661200 or old device 6661200 too", None, None))
    rows.append((300, "for room number 7771234 only", None, None))
    found = {r.doc_id: r.text for r in personal_data.mask_personal_data(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[200] == "a spare machine <ID> or old device 6661200 too" and found[300] == rows[-1][1]


def passes_luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    common = {"aa": ["sun", "moon", "water", "stone"], "bb": ["zonne", "maan", "wasser", "stein"]}
    rows = [(k, " ".join(rng.choices(common[lang], k=12)), lang) for k in range(200) for lang in [("aa", "bb")[k % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs.where("doc_id < 150"))
    found = language.identify_languages(docs.where("doc_id >= 150"), model).collect()
    assert all(r.lang_pred == ("aa", "bb")[r.doc_id % 2] and 0.5 < r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, "12 ½ !"), (3, "wasserstein")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify_languages(odd, model).collect()} == {1: "und", 2: "und", 3: "bb"}
    nothing = language.fit_language_model(docs.limit(0))
    assert {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}


def test_quality_grades_of_held_out_texts(spark):
    rng = random.Random(7)
    faults = [[], ["junk"], ["junk", "awful"]]
    rows = [(k, " ".join([*words(rng, 30, 60), *faults[k % 3]]), 2 - k % 3) for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.fit_quality_model(docs, docs.where("doc_id < 600").select("doc_id", "grade"))
    found = quality.rate_quality(docs.where("doc_id >= 600"), model).collect()
    assert np.mean([round(r.expected_grade) == 2 - r.doc_id % 3 for r in found]) > 0.95
    assert list(model.thresholds) == sorted(model.thresholds)
    odd = spark.createDataFrame([(1, None, None, None), (2, " ", None, None)], SCHEMA)
    assert {r.expected_grade for r in quality.rate_quality(odd, model).collect()} == {0.0}
    assert quality.select_quality(odd, model, 0.5).columns == odd.columns


def test_line_rules(spark):
    good = "This is a plain sentence of content with several words in it."
    bad = "HOME!! | LOGIN!! | CART!! | $$$"
    rated = spark.createDataFrame([(k, "\n".join([(good, bad)[k % 2] + str(k)] * 4), 1 - k % 2) for k in range(60)], "doc_id long, text string, good int")
    model = line_quality.fit_on_documents(rated, rated)
    body = "\n".join(f"This is {k} a plain{k} sentence{k} of content{k} with several{k} words{k} in it{k}." for k in range(5))
    rows = [(1, body), (2, "\n".join(f"{bad}{k}" for k in range(9))), (3, None), (4, "few words"), (5, "one two three four five six seven eight nine ten\n" * 3)]
    found = {r.doc_id: r for r in line_quality.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert found[1].kept and not found[2].kept and not found[2].base_failed
    assert (found[3].n_words, found[3].base_failed, found[4].base_failed) == (0, True, True)
    assert (found[5].n_words, found[5].n_dup_lines, found[5].n_repeat_words, found[5].word_chars) == (30, 2, 30, 117)
    assert found[2].n_symbols == 9 * 6
