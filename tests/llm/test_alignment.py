"""Token alignment against whole texts and all pairs; texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from wattline.llm import token_alignment

TEXTS = [None, "", " ", "a", "  two  spaces ", "tabs\t and\n\n  lines \r\n", "Zürich naïve 你好世界 \U0001f600!", "it's <|endoftext|> </s> <unk>",
         "has ▁ inside", "\x00 control \x1c x\x1f  y", "no break 　 wide", "x" * 5000, "don't stop 12345 times, ok?", "lang " * 3000, "\n", "end\n "]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute_force(texts, files):
    """Spans of whole texts' tokens, and every overlap by comparing all pairs nearby."""
    letters = token_alignment.byte_letters()
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    rows = []
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        parts_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        parts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
            rows.append(None)
            continue
        ends = [[sum(map(len, parts[:i + 1])) for i in range(len(parts))] for parts in (parts_a, parts_b)] if len(text) < 3000 else [
            [len(b"".join(parts[:i + 1])) for i in range(len(parts))] for parts in (parts_a, parts_b)]
        owner = [[i for i, part in enumerate(parts) for _ in part] for parts in (parts_a, parts_b)]
        links = sorted(set(zip(*owner)))
        groups, at = [], (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            to = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append((ids_a[at[0]:to[0]], ids_b[at[1]:to[1]]))
            at = to
        rows.append((len(ids_a), len(ids_b), groups, [(ids_a[i], ids_b[j]) for i, j in links]))
    return rows


def test_alignment_matches_whole_texts(spark, files, monkeypatch):
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choice(["word ", "straße", " ", "  ", "\n", "\t", "é", " ", ".", "1", "的", "​", "~~", "the "])
                             for _ in range(rng.randrange(40))) for _ in range(150)] + TEXTS[3:7]
    expected, counts = brute_force(texts, files), Counter()
    for row in expected:
        counts.update(row[3] if row else [])
    top = {}
    for (_, b), n in counts.items():
        top[b] = max(top.get(b, 0), n)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "same id", "x"), (None, "same id", "y")],
                                 "doc_id long, text string, pairs string").repartition(3)
    extra = Counter(brute_force(["same id"], files)[0][3] * 2)
    counts += extra
    for (_, b), _ in extra.items():
        top[b] = max(n for (_, other), n in counts.items() if other == b)
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", 500)
    found = {r.doc_id: r for r in token_alignment.align_tokens(docs, *files).collect()}
    assert len(found) == len(texts) + 1
    for i, row in enumerate(expected):
        r, (n_a, n_b, groups, links) = found[i], row or (0, 0, [], [])
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert tuple(r) == (i, n_a, n_b, len(groups), len(links), sum(counts[x] == top[x[1]] for x in links), sum(counts[x] for x in links),
                            hashlib.sha256(written.encode()).hexdigest() if row else ""), texts[i]
    groups = {r.doc_id: [(g.a, g.b) for g in r.groups] for r in token_alignment.token_groups(docs, *files).collect()}
    assert all(groups[i] == (row[2] if row else []) for i, row in enumerate(expected))
    assert token_alignment.align_tokens(docs.limit(0), *files).count() == 0


def test_blocks_are_counted_one_at_a_time(spark, files):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    plan = token_alignment.align_tokens(docs, *files)._jdf.queryExecution().optimizedPlan().toString()
    assert "CoGroup" in plan and "collect_list" not in plan  # no task gathers the pairs of all its blocks
