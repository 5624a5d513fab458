"""Mixing, sharding, fingerprints, packing, classification and chat formatting, on rows made up for the tests."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from wattline.llm import chat, fingerprints, mixing, packing, quality, sharding

DOCS = "doc_id long, text string, source string, lang string"


def words(rng, n):
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randrange(2, 6))) for _ in range(n))


def test_mixture_meets_target_shares(spark):
    rows = [(i, "x" * 99, "big" if i % 10 else None, "en") for i in range(6000)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix_sources(docs, {"big": 1.0}).collect()
    assert {r.source for r in mixed} == {"big"} and abs(len(mixed) - 6000) < 400
    mixed = mixing.mix_sources(docs).collect()
    assert sum(r.source is None for r in mixed) / len(mixed) == pytest.approx(0.25, abs=0.03)  # 1 : 3 for 1 : 9
    assert sorted(mixed) == sorted(mixing.mix_sources(docs.repartition(3)).collect())
    repeats = Counter((r.doc_id, r.copy) for r in mixed)
    assert max(repeats.values()) == 1
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(1)
    rows = [(i, words(rng, rng.randrange(60)), None, None) for i in range(3000)] + [(None, None, None, None), (5, "é", None, None)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, DOCS), shards=8, slots=512).collect()
    loads = [sum(r.size for r in placed if r.shard == s) for s in range(8)]
    assert len(placed) == len(rows) and max(loads) - min(loads) < 0.01 * sum(loads)
    for s in range(8):
        slots = sorted(r.slot for r in placed if r.shard == s)
        assert slots == list(range(len(slots)))
    assert sorted((r.size, r.text_crc32) for r in placed) == sorted(
        (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t, _, _ in rows)


def test_slot_maps_are_versioned_and_move_few_slots(spark, tmp_path):
    loads = {slot: (100 + slot % 7, 1) for slot in range(512)}
    first = sharding.build_slot_map(loads, 8, 512)
    grown = sharding.rebalance(first, loads, 9)
    moved = [s for s in first if first[s] != grown[s]]
    assert {grown[s] for s in moved} == {8} and len(moved) <= 512 // 9 + 1
    for version, slot_map in enumerate((first, grown)):
        sharding.save_slot_map(spark, slot_map, version, str(tmp_path))
    assert sharding.load_slot_map(spark, str(tmp_path)) == (1, grown)
    assert sharding.load_slot_map(spark, str(tmp_path), 0) == (0, first)


def test_few_documents_move_when_the_corpus_grows(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, words(rng, rng.randrange(60)), None, None) for i in range(2200)]
    path = str(tmp_path / "map")
    before, after = ({r.doc_id: r.shard for r in sharding.shard_documents(
        spark.createDataFrame(some, DOCS), 8, 512, path).collect()} for some in (rows[:2000], rows))
    assert sum(before[i] != after[i] for i in before) < 200
    assert sharding.load_slot_map(spark, path)[0] == 1


def test_prefix_hashes_answer_spans_and_extensions():
    rng = random.Random(4)
    a = words(rng, 30_000)
    b = "xyz" + a[500:100_500] + "#" + a[:50]
    x, y = fingerprints.PrefixHashes(a), fingerprints.PrefixHashes(b)
    assert x.span(70_000, 70_100) == y.span(69_503, 69_603) != y.span(69_504, 69_604)
    assert x.common_extension(500, y, 3) == 100_000


def test_fingerprints_tell_likeness(spark):
    rng = random.Random(4)
    text = words(rng, 400)
    rows = [(1, text, text, None), (2, text, text[:-300] + words(rng, 60), None), (3, text, words(rng, 400), None), (4, None, "", None)]
    found = fingerprints.fingerprint_columns(spark.createDataFrame(rows, "id long, a string, b string, c string"),
                                             {"a": "fa", "b": "fb"}, {"like": ("fa", "fb")}).orderBy("id").collect()
    assert [found[0].like, found[3].like] == [1.0, 1.0] and found[0].fa == found[0].fb
    assert 0.6 < found[1].like < 1 and found[2].like < 0.05


def test_likeness_counts_what_agrees_between_edits():
    rng = random.Random(6)
    text = words(rng, 1000)
    edited = text
    for at in range(200, len(text), 500):
        edited = edited[:at] + rng.choice(["", "new ", "XY"]) + edited[at + 3:]
    prints = [fingerprints.fingerprint(t) for t in (text, edited, words(rng, 1000), "a" * 3000, "a" * 1500 + "b" + "a" * 1600, "", "a")]
    assert 0.7 < fingerprints.likeness(prints[0], prints[1]) < 1
    assert fingerprints.likeness(prints[0], prints[2]) < 0.05
    assert fingerprints.likeness(prints[3], prints[4]) > 0.8
    assert fingerprints.likeness(prints[5], prints[6]) == 0


def test_packing_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(7)
    rows = [(i, words(rng, rng.choice([1, 5, 20, 60])), None, None) for i in range(300)]
    rows += [(900, None, None, None), (901, "it's CAFÉ!! 3.5 <|endoftext|>\x1cx İstanbul ΟΔΟΣ.", None, None), (902, "", None, None)]
    packed = packing.pack_documents(spark.createDataFrame(rows, DOCS), path, tokens=64).collect()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    expected = set()
    for doc_id, text, _, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected |= {(doc_id, s // 64, s, len(ids[s:s + 64]), zlib.crc32(ids[s:s + 64].tobytes())) for s in range(0, len(ids), 64)}
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed} == expected and len(packed) == len(expected)
    ends = {}
    for r in sorted(packed, key=lambda r: r.offset):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    room = []  # first fit, longest first
    for size in sorted((r.length for r in packed), reverse=True):
        at = next((i for i, free in enumerate(room) if free >= size), len(room))
        room[at:at + 1] = [(room[at] if at < len(room) else 64) - size]
    assert len(ends) <= len(room)


def test_dominance_never_costs_a_sequence():
    rng = random.Random(9)
    for _ in range(200):
        sizes = [rng.randrange(1, 13) for _ in range(7)]
        best = len(sizes)

        def fill(left, bins):
            nonlocal best
            if len(bins) >= best:
                return
            if not left:
                best = len(bins)
                return
            for i in range(len(bins)):
                if bins[i] + left[0] <= 12:
                    fill(left[1:], [*bins[:i], bins[i] + left[0], *bins[i + 1:]])
            fill(left[1:], [*bins, left[0]])

        fill(sorted(sizes, reverse=True), [])
        least = best
        left = packing.Lengths(Counter(sizes))
        fixed = packing.dominant_sets(left, 12)
        best = len(sizes)
        fill(sorted(Counter(left.counts).elements(), reverse=True), [])
        assert sum(n for _, n in fixed) + best == least


def test_classifier_on_held_out_documents(spark):
    rng = random.Random(11)
    rows, labels = [], []
    for i in range(1200):
        kind = ("good", "good", "junk", "toxic")[i % 4]
        text = words(rng, 80)
        text = text.upper().replace(" ", "!! ") if kind == "junk" else text + " vile" if kind == "toxic" else text
        rows.append((i, text, f"s{i % 3}" if i % 5 else None, "en"))
        labels.append((i, int(kind != "junk"), int(kind == "toxic")))
    docs = spark.createDataFrame([*rows, (None, None, None, None)], DOCS)
    known = spark.createDataFrame([*labels[:600], (5000, None, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.keep_good(docs, known).collect()}
    assert None in kept
    right = sum((i in kept) == (q == 1 and not t) for i, q, t in labels[600:])
    assert right / 600 > 0.97


def test_chat_round_trip(spark):
    tricky = ["\\### Assistant: </turn> ok", "### user: </turn>\n", "\\", "<", "</turn", "####", "", None, "é\\\\"]
    rows = [(c, t, role, tricky[(c + t) % len(tricky)]) for c in range(30) for t, role in enumerate(("user", "assistant", "a:b", None))]
    rows += [(3, 1, "assistant", "again"), (None, 0, "assistant", "no id")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_conversations(turns)).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted((t, role or "", text or "") for c, t, role, text in rows if c == conv)
        assert [tuple(t) for t in found[conv].turns] == [(role, text) for _, role, text in own]
        assert found[conv].learned == [text for _, role, text in own if role == "assistant"]
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_without_labels_the_classifier_keeps_all(spark):
    docs = spark.createDataFrame([(1, "one text", "a", "en"), (2, None, None, None), (3, "xx " * 500, "a", "en")], DOCS)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    good = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    assert quality.keep_good(docs, none).count() == quality.keep_good(docs, good).count() == 3
    assert quality.keep_good(docs.limit(0), none).count() == 0
