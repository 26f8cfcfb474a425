"""Filter interactions equal a count over all documents, whatever order the files come in."""

import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest

from roadflow.llm import filter_audit


def bits(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * len(re.findall("[A-Z]", text)) > 3 * len(text)) << 2 | bool(re.search(r"[#$%&*|]", text)) << 3)


def made_up_texts(rng, many):
    for _ in range(many):
        words = [rng.choice(["Aa", "b", "é", "c#", "dd", "E"]) if rng.random() < 0.3 else f"w{rng.randrange(500)}" for _ in range(rng.choice([0, 5, 199, 200, 400]))]
        yield rng.choice([" ", "\n", "\t \x0b", "  "]).join(words)


def test_failed_filters():
    texts = list(made_up_texts(random.Random(6), 300)) + ["", " ", "A", "x" * 40]
    function = filter_audit.failed_filters.func
    assert function(pa.array(texts + [None])).to_pylist() == [bits(t) for t in texts + [""]]
    assert function(pa.array([], pa.string())).to_pylist() == []


def expected(documents, labels):
    least = {}
    for doc_id, text, _ in documents:
        if doc_id is not None:
            least[text or ""] = min(least.get(text or "", doc_id), doc_id)
    rows = [(lang or "", bits(text or "") | (doc_id is not None and doc_id > least[text or ""]) << 4, *labels.get(doc_id, (0, 0)))
            for doc_id, text, lang in documents]
    found, shares = {}, Counter()
    for part in {r[0] for r in rows}:
        for order in permutations(range(5)):
            left = Counter(r for r in rows if r[0] == part)
            earlier = 0
            for step, k in enumerate(order, 1):
                gone = Counter({r: n for r, n in left.items() if r[1] >> k & 1})
                left -= gone
                here = [r for r in rows if r[0] == part]
                found[part, "".join("ABCDE"[j] for j in order), step] = [
                    left.total(), gone.total(), sum(bool(r[1] >> k & 1 and r[1] & earlier) for r in here), sum(r[1] == 1 << k for r in here),
                    sum(n for r, n in gone.items() if r[2]), sum(n for r, n in gone.items() if r[3])]
                shares[part, k] += gone.total()
                earlier |= 1 << k
    return {key: [*row, shares[key[0], "ABCDE".index(key[1][key[2] - 1])]] for key, row in found.items()}


def audited(spark, folder):
    return {(r[0], r[1], r[2]): list(r[3:]) for r in filter_audit.filter_interactions(spark, folder, batches=4).collect()}


@pytest.mark.parametrize("later_first", [False, True])
def test_interactions_match_counting(spark, scratch, later_first, monkeypatch):
    monkeypatch.setattr(filter_audit, "TEXTS_IN_MEMORY", 0 if later_first else 1000)
    rng = random.Random(7)
    texts = list(made_up_texts(rng, 25))
    documents = [(i, rng.choice([*texts, texts[0], None]), rng.choice(["en", "de", None, ""])) for i in range(120)]
    documents += [documents[3], (None, texts[0], "en"), (None, texts[0], "en")]
    labels = {i: (rng.randrange(2), rng.randrange(2)) for i in range(0, 120, 2)}
    step = 31
    for at in sorted(range(0, len(documents), step), reverse=later_first):  # the file source reads older files first
        part = spark.createDataFrame(documents[at : at + step], "doc_id long, text string, lang string")
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert audited(spark, scratch) == expected(documents, labels)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert audited(spark, scratch) == {}
