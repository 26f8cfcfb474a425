"""Token ids of odd texts, and packing without padding, against the tokenizer itself."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from roadflow.llm import slack_packing
from roadflow.llm.token_ids import TextEncoder

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BITS = [" ", "  ", "\n", "\t", " \n", " ", " ", "\x85", "\x1c", "foo", "Bar's", "12", "<|endoftext|>", "<|startoftext|>", "é", "́",
        "ΣΑΣ", "дом", "!", "'re", "中文", "<", "|", "a.b", "don't", "x'", "!'s"]  # made up to fall on every kind of border


def direct_ids(name, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("kept", [0, 1 << 20])
def test_ids_are_those_of_the_whole_text(name, kept, monkeypatch):
    monkeypatch.setattr("roadflow.llm.token_ids.KEPT_IDS", kept)
    monkeypatch.setattr("roadflow.llm.token_ids.SLICE_BYTES", 5000)
    rng = random.Random(1)
    texts = ["".join(rng.choice(BITS) for _ in range(rng.randint(0, 12))) for _ in range(5000)] + [None, "", "ab " * 40_000]
    found = []
    for ids, ends in TextEncoder(os.path.join(FOLDER, name)).encode(pa.array(texts)):
        found += [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])]
    assert found == direct_ids(name, texts)


def test_closest_fill_matches_all_choices():
    rng = random.Random(2)
    for _ in range(300):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(5)}
        sums = {0}
        for length, many in counts.items():
            sums = {s + k * length for s in sums for k in range(many + 1 - (length == max(counts)))}
        chosen = slack_packing.closest_fill(counts, 40)
        assert all(many <= counts[length] for length, many in chosen.items()) and max(counts) in chosen
        assert sum(a * b for a, b in chosen.items()) == max(counts) + max(s for s in sums if s + max(counts) <= 40)


def check_packing(rows, texts, capacity, end_id=1):
    """Every id lies in one piece, and sequences are full or have a power of two as length."""
    by_document, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        by_document[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for number, ids in enumerate(direct_ids("word_bpe_49k.json", texts)):
        own, at = ids + [end_id], 0
        for r in sorted(by_document.pop(number), key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(own)
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(np.array(own[r["start"] : at], "<u4").tobytes())
        assert at == len(own)
    assert not by_document
    sizes = []
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        sizes.append(at)
    short = [s for s in sizes if s < capacity]
    assert max(sizes, default=0) <= capacity and all(s & (s - 1) == 0 for s in short) and len(set(short)) == len(short)


def test_packing_leaves_no_padding(spark):
    rng = random.Random(3)
    texts = [None, "", "x"] + [" ".join(rng.choice(["red", "green", "blue."]) for _ in range(rng.randint(0, 150))) for _ in range(200)]
    texts += ["the same " * 22] * 300 + ["word " * 5000]  # a length that never fills a sequence by itself, and a long text
    frame = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, place string, length int")
    packed = slack_packing.pack_texts(frame, os.path.join(FOLDER, "word_bpe_49k.json"), capacity=64)
    assert packed.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    check_packing(packed.collect(), texts, 64)


def test_packing_of_repeated_rows_and_empty_tables(spark):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    same = spark.createDataFrame([(1, "a b c")] * 10 + [(None, "a b c")], "doc_id long, text string")
    rows = slack_packing.pack_texts(same, path, capacity=16).collect()
    assert sum(r["length"] for r in rows) == 44 and len({(r["sequence_id"], r["offset"]) for r in rows}) == len(rows)
    assert slack_packing.pack_texts(same.limit(0), path).count() == 0
