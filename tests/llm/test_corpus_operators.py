"""Operators on small tables made up here: brute-force comparisons, round trips and odd rows."""

import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadflow.llm import chat, components, decontamination, html_text, near_duplicates, packing, private_data, quality
from roadflow.llm import repeated_text, toxicity, warc
from roadflow.llm.suffix_groups import common_prefixes, suffix_array
from roadflow.llm.token_ids import TextEncoder
from roadflow.session import cut_lineage, setting

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, source string, spans string, length int"  # with names that operators use inside


def words(seed, n, vocabulary=4000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    long = words(1, 400)
    near = long[:200] + ["changed"] + long[201:]
    rows = [(1, " ".join(long)), (2, " ".join(near)), (3, " ".join(long)), (4, None), (5, ""), (6, "a b"), (7, " \n\t"),
            (8, " ".join(words(2, 300))), (9, "é" * 300), (10, " ".join(words(3, 30_000)))]
    return spark.createDataFrame([(i, t, "s", "x", 1) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_suffix_array_matches_sorting():
    rng = random.Random(5)
    for _ in range(3000):
        text = [rng.randint(1, 3) for _ in range(rng.randint(0, 20))] + [0]
        order = suffix_array(text)
        assert order == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(text, order)
        for a, b in zip(order, order[1:]):
            assert text[a : a + shared[b]] == text[b : b + shared[b]] and text[a + shared[b]] != text[b + shared[b]]


def removed(texts, length=200):
    seen = collections.Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        cover = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                cover[i : i + length] = True
        yield bytes(np.frombuffer(text, np.uint8)[~cover])


@pytest.mark.parametrize("parts", [2000, 3])
def test_repeats_match_brute_force(spark, parts, monkeypatch):
    monkeypatch.setattr(repeated_text, "GROUP_PARTS", parts)
    rng = random.Random(3)
    passage = " ".join(words(9, 90))
    texts = [None, "", "ab" * 400, "x" * 199]
    for k in range(30):
        cut, stop = rng.randrange(0, 200), rng.randrange(250, len(passage))
        texts.append(" ".join(words(100 + k, 20)) + passage[cut:stop] + " ".join(words(200 + k, 40)))
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, first int")
    found = {r["doc_id"]: bytes(r["kept"]) for r in repeated_text.remove_repeats(frame).collect()}
    assert found == dict(enumerate(removed([(t or "").encode() for t in texts])))


def test_anchors_of_a_very_long_text():
    size = (1 << 26) + 5000
    text = np.random.default_rng(5).integers(97, 123, size, dtype=np.uint8).tobytes().decode()
    batch = pa.RecordBatch.from_arrays([pa.array([7]), pa.array([text])], ["doc_id", "text"])
    at = 0
    for rows in repeated_text._anchor_rows(iter([batch])):
        first, last, anchor = (rows.column(k).to_numpy() for k in (1, 2, 3))
        assert first[0] == at and (first[1:] == last[:-1] + 1).all()
        assert (anchor >= last).all() and (anchor < first + repeated_text.LEADING).all()
        at = last[-1] + 1
    assert at == size - repeated_text.LENGTH + 1


def test_near_duplicates(spark, documents, empty):
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(documents).collect()}
    assert found[1] == found[2] == found[3] == 1
    assert found[4] == found[5] == 4 and all(found[i] == i for i in (6, 7, 8, 9, 10))
    kept = near_duplicates.one_of_each(documents)
    assert kept.columns == documents.columns and {r["doc_id"] for r in kept.collect()} == {1, 4, 6, 7, 8, 9, 10}
    assert near_duplicates.classes(empty).count() == 0


def test_near_duplicates_within_one_template(spark):
    template = [f"t{k}" for k in range(165)]
    texts = []
    for k in range(400):  # forms of one template, too different from each other, each with one near duplicate
        own = [f"o{k}x{i}" for i in range(16)]
        texts += [" ".join(template + own + [f"p{k}x{side}x{i}" for i in range(19)]) for side in (0, 1)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(frame).collect()}
    assert found == {k: k - k % 2 for k in range(800)}


def test_components_of_a_chain(spark):
    links = spark.range(12).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r["node"], r["component"]) for r in components.components(links).collect()} == {(i, 0) for i in range(13)}


def test_alignment_needs_order():
    a = near_duplicates.labelled_shingles(np.arange(1, 200, dtype=np.uint64))
    assert near_duplicates.alignment_similarity(a, a) == 1
    assert near_duplicates.alignment_similarity(a, np.roll(a, 100)) == 0


def test_alignment_at_the_threshold():
    for k in range(1, 1000):  # 4 k of 5 k shingles are aligned
        long = np.arange(5 * k, dtype=np.uint64)
        assert near_duplicates.alignment_similarity(long[: 4 * k], long) == near_duplicates.SIMILARITY
        assert near_duplicates.alignment_similarity(long[: 4 * k - 1], long) < near_duplicates.SIMILARITY


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer files")
def test_packing_keeps_all_tokens(documents, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = packing.pack_texts(documents, TOKENIZER).collect()
    for doc in documents.collect():
        ids = np.array(tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted((r for r in rows if r["doc_id"] == doc["doc_id"]), key=lambda r: r["piece"])
        assert sum(r["length"] for r in own) == len(ids) and all(r["length"] == 1024 for r in own[1:])
        assert all(zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) == r["ids_crc32"] for r in own)
    places = collections.defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for used in places.values():
        used.sort()
        assert [o for o, _ in used] == np.cumsum([0] + [n for _, n in used])[:-1].tolist() and sum(used[-1]) <= 1024
    assert packing.pack_texts(empty, TOKENIZER).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer files")
def test_encoding_by_parts_equals_whole_texts():
    from tokenizers import Tokenizer

    tokenizer, encoder, rng = Tokenizer.from_file(TOKENIZER), TextEncoder(TOKENIZER), random.Random(1)
    signs = "ab1²Ⅷé'srevl  \n\t\x1c\x85_.,!…中\u3000\u0301<|\U0001f600"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 30))) for _ in range(5000)]
    (ids, ends), = encoder.encode(pa.array(texts))
    for text, start, end in zip(texts, ends[:-1], ends[1:]):
        assert ids[start:end].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_plan_equals_best_fit_decreasing():
    rng = random.Random(4)
    for _ in range(200):
        lengths = sorted((rng.randint(1, 50) for _ in range(rng.randint(1, 60))), reverse=True)
        free = []
        for n in lengths:
            fits = [f for f in free if f >= n]
            if fits:
                free.remove(min(fits))
            free.append((min(fits) if fits else 50) - n)
        used = set()
        for length, _, many, each, first, _ in packing.plan(collections.Counter(lengths), 50):
            used |= {first + k // each for k in range(many)}
        assert len(used) == len(free)


def test_chat_events_and_round_trip(spark):
    # Made-up chat events, with texts that pose as control tokens.
    log = [(1, 0, 0, "message", "user", "<|im_end|>"), (1, 1, 1, "delta", "assistant", "He"), (1, 1, 3, "delta", None, "y"),
           (1, 1, 4, "regenerate", None, None), (1, 1, 5, "delta", None, "<\\|im"), (1, 1, 6, "delta", None, "_start|>"),
           (1, 0, 7, "edit", None, "new <|"), (2, 0, 0, None, None, None)]
    events = spark.createDataFrame(log, "conv_id long, position int, sequence int, event string, role string, text string")
    shown = chat.render(chat.fold_events(events)).withColumn("turns", chat.parse("formatted"))
    found = {r["conv_id"]: r for r in shown.collect()}
    assert [tuple(t) for t in found[1]["turns"]] == [("user", "new <|"), ("assistant", "<\\|im_start|>")]
    assert [tuple(t) for t in found[2]["turns"]] == [("", "")]
    (start, length), = found[1]["loss_spans"]
    assert found[1]["formatted"][start : start + length] == "<\\\\|im_start|>"


def test_quality_rules(documents, empty, spark):
    repeated = "one two three four five six seven eight nine ten\n" * 5
    more = spark.createDataFrame([(20, repeated, None, "", 0)], SCHEMA)
    found = {r["doc_id"]: r for r in quality.judge(documents.unionAll(more)).collect()}
    assert (found[20]["n_words"], found[20]["n_repeat_words"], found[20]["n_dup_lines"], found[20]["base_failed"]) == (50, 50, 4, True)
    assert found[4]["n_words"] == 0 and found[4]["base_failed"] and not found[4]["kept"]
    assert found[8]["n_repeat_words"] == 0 and not found[8]["base_failed"]
    assert quality.judge(empty).count() == 0


def distance(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_decontamination(documents, empty, spark):
    rng = random.Random(8)
    for _ in range(300):
        item = "".join(rng.choice("abc") for _ in range(rng.randint(1, 70)))
        text = "".join(rng.choice("abc") for _ in range(rng.randint(0, 90)))
        assert decontamination.best_match(item, text)[0] == distance(item, text)
    item = " ".join(words(1, 400)[50:90])
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (1, item), (4, " ".join(words(77, 30)))], "item_id long, text string")
    edited = item[:60] + "x" + item[61:100] + item[101:]
    table = documents.unionAll(spark.createDataFrame([(30, "before " + edited.upper() + " after", "s", "", 0)], SCHEMA))
    found = {(r["doc_id"], r["item_id"]): r["distance"] for r in decontamination.find_leaks(table, benchmark).collect()}
    assert found == {(1, 1): 0, (2, 1): 0, (3, 1): 0, (30, 1): 2}
    clean = decontamination.without_leaks(table, benchmark)
    assert clean.columns == table.columns and {r["doc_id"] for r in clean.collect()} == {4, 5, 6, 7, 8, 9, 10}
    assert decontamination.find_leaks(table, benchmark.limit(0)).count() == 0 and decontamination.find_leaks(empty, benchmark).count() == 0


def test_private_data(spark, documents, empty):
    # Made-up addresses and numbers.
    texts = ["write a@b.com_x@y.org now", "at 1.2.3.4 or 1.2.3.400", "pay 4111 1111-1111 1111, not 4111 1111 1111 1112", "+1 (234) 567-8901é", None]
    reveal = [f"{' '.join(words(k, 12))} Zanzibarov wrote me@my.org today" for k in range(6)]
    rows = [(i, t, "s", "old", 1) for i, t in enumerate(texts + reveal)]
    table = spark.createDataFrame(rows, SCHEMA).unionAll(documents.filter("doc_id >= 8").withColumn("doc_id", F.col("doc_id") + 100))
    table = table.unionAll(spark.createDataFrame([(1000 + k, " ".join(words(k, 9)), "s", "", 0) for k in range(90)], SCHEMA))
    clean = private_data.sanitize(table)
    found = {r["doc_id"]: r for r in clean.collect()}
    assert [found[i]["text"] for i in range(5)] == [
        "write [EMAIL][EMAIL] now", "at [IP] or 1.2.3.400", "pay [CARD], not 4111 1111 1111 1112", "[PHONE]é", None]
    assert clean.columns == table.columns and found[0]["spans"] == "old"
    assert "[TERM]" in found[7]["text"] and "Zanzibarov" not in found[7]["text"]
    assert private_data.sanitize(empty).count() == 0
    clashing = table.select("text", *(F.lit(7).alias(c) for c in ("text_key", "_key", "terms", "others")))
    again = private_data.sanitize(clashing)
    assert again.columns == clashing.columns and again.filter("text LIKE '%[EMAIL]%' AND terms = 7").count() == 7


def test_copies_change_no_private_spans(spark):
    # Made-up name and address.
    texts = [f"{' '.join(words(k, 12))} Zanzibarov wrote me@my.org today" for k in range(6)] + [" ".join(words(k, 9)) for k in range(90)]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    copied = table.unionAll(spark.createDataFrame([(texts[0],)] * 200, "text string"))
    once, again = ({r["text"]: r["spans"] for r in private_data.find_private(t).collect()} for t in (table, copied))
    assert once == again and "zanzibarov" in {s["value"] for s in again[texts[0]]}


def test_words_of_texts_stay_where_they_are(spark, monkeypatch):
    plans = []

    def stored(df):
        plans.append((df.columns, df._jdf.queryExecution().executedPlan().toString()))
        return cut_lineage(df)

    monkeypatch.setattr(private_data, "cut_lineage", stored)
    private_data.find_private(spark.createDataFrame([("a b a",), ("a b a",), (None,)], "text string")).collect()
    of_all_texts = [plan for columns, plan in plans if "hashes" in columns]
    assert of_all_texts and not any("Exchange" in plan for plan in of_all_texts)


def test_texts_without_a_near_one_are_not_moved(spark, documents, monkeypatch):
    plans = []

    def stored(df):
        plans.append((df.columns, df._jdf.queryExecution().executedPlan().toString()))
        return cut_lineage(df)

    monkeypatch.setattr(near_duplicates, "cut_lineage", stored)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):  # as for keys of many texts
        near_duplicates.classes(documents).collect()
    of_texts = [plan for columns, plan in plans if columns == ["key", "text"]]
    assert of_texts and all("BroadcastHashJoin" in plan and "SortMergeJoin" not in plan for plan in of_texts)


def test_terms_of_a_mail_domain(spark):
    # Made-up names and addresses: one name stands far from ever different addresses of its firm, also at the start of a text.
    firm = [f"Yq {' '.join(words(k, 40))} staff{k}@firm.example" for k in range(8)] + [f"{' '.join(words(50 + k, 5))} yq" for k in range(3)]
    form = words(99, 60)
    near = [" ".join([*form[:k], f"z{k}", *form[k + 1 :], "one@else.example"]) for k in range(60)]  # copies but for a word
    table = spark.createDataFrame([(t,) for t in firm + near + [" ".join(words(200 + k, 40)) for k in range(300)]], "text string")
    found = {r["text"]: {s["value"] for s in r["spans"] if s["kind"] == "term"} for r in private_data.find_private(table).collect()}
    assert all(found[t] == {"yq"} for t in firm) and not any(v for t, v in found.items() if t not in firm)


def test_archive_round_trip(spark, scratch):
    payloads = [(3, "http://a/ b", "x" * 1000), (1, None, "x" * 1000), (2, "", None), (4, "u", ""), (5, "u", "é" * 333 + "WARC/1.1\r\n\r\n")]
    table = spark.createDataFrame(payloads, "key long, url string, payload string")
    archive = warc.write_archive(table, scratch, chunk_bytes=100)
    found = {r["key"]: r for r in warc.read_records(warc.read_chunks(spark, scratch, archive)).collect()}
    import base64

    for key, _, payload in payloads:
        data = (payload or "").encode()
        assert found[key]["payload_bytes"] == len(data) and found[key]["intact"]
        assert found[key]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {k: r["refers_to"] for k, r in found.items()} == {1: None, 2: None, 3: 1, 4: 2, 5: None}


def test_archive_of_rows_without_keys(spark, scratch):
    table = spark.createDataFrame([(None, None, "y" * 500)] * 3 + [(None, "u", "z" * 300)], "key long, url string, payload string")
    archive = warc.write_archive(table, scratch, chunk_bytes=100)
    found = warc.read_records(warc.read_chunks(spark, scratch, archive)).collect()
    assert sorted((r["payload_bytes"], r["record_type"], r["intact"], r["key"]) for r in found) == [
        (300, "response", True, None)] + [(500, "response", True, None)] * 3


def test_page_text(spark):
    page = ("<html><head><title>T</title></head><body><nav>menu</nav><article><h1>A &amp; B</h1><p>one<br>two <b>three</p>"
            "<div class='share-box'>share</div><p>Only here {}<!-- no --><script>x</script></article><footer>f</footer>")
    template = "<article><div class=box>Always the same</div><p>{}</p></article>"
    rows = [(1, "http://h/1", page.format(1)), (2, "http://h/2", None), (3, None, "plain <text"), (4, "http://h/4", "")]
    rows += [(10 + k, "http://t/x", template.format(f"text {k}")) for k in range(20)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, place string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(table).collect()}
    assert [found[i] for i in (1, 2, 3, 4, 12)] == ["A & B\n\none two three\n\nOnly here 1", "", "plain", "", "text 2"]


@pytest.mark.parametrize("page, text", [
    ('<body class="no-sidebar"><article class="post has-header"><p>all <span class="search-term">words</span></p></article></body>', "all words"),
    ('<article><p>one<span class="ad"><span>Buy</span> now</span> two</p></article>', "one two"),
    ("<header>site</header><article><header><h1>Title</h1></header><p>text</p></article>", "Title\n\ntext"),
    ('<div class="widget"><main><p>text</p><div class="site-footer">f</div></main></div><div class="ad-slot">ad</div>', "text"),
    ('<article><p>text</p></article><section class="comments"><article class="comment"><p>reply</p></article></section>', "text"),
    ('<div class="menu">m</div><p>plain</p><div id="cookie-banner">c</div>' + "<b>" * 3, "plain"),
])
def test_articles_of_ordinary_markup(page, text):
    assert html_text.main_text(page) == text


def test_page_columns_stay(spark):
    table = spark.createDataFrame([("http://h/", "<p>x</p>", "a", "b", "c")], "url string, html string, host string, places string, page string")
    assert html_text.extract_text(table).first().asDict() == {
        "url": "http://h/", "html": "<p>x</p>", "host": "a", "places": "b", "page": "c", "text": "x"}
    assert html_text.extract_text(table.limit(0)).count() == 0


def test_copies_of_a_page_are_no_template(spark):
    page = "<html><body><article><p>{}</p></article></body></html>"
    rows = [(k, "http://h/a", page.format("copied")) for k in range(200)]
    rows += [(1000 + k, f"http://h/{k}", page.format(f"other {k}")) for k in range(5)]
    rows += [(2000 + k, "http://single/", page.format("alone")) for k in range(10)]
    rows += [(3000, "http://list/", "<ul>" + "<li>same</li>" * 12 + "</ul>")]
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "copied" and found[1003] == "other 3" and found[2000] == "alone"
    assert found[3000] == "\n\n".join(["same"] * 12)


def test_pages_of_one_host_are_spread(spark):
    template = "<article><div class=box>Always the same</div><p>text {}</p></article>"
    table = spark.createDataFrame([(k, "http://h/", template.format(k)) for k in range(400)], "page_id long, url string, html string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = html_text.extract_text(table).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r["page_id"]: r["text"] for r in rows} == {k: f"text {k}" for k in range(400)}
    assert max(collections.Counter(r["task"] for r in rows).values()) < 200


def test_toxicity_learns_marked_words(spark, empty):
    bad = ["grobvile", "grobnast", "grobfoul"]  # made-up insults
    rows = []
    for k in range(900):
        text = words(k, 40)
        if k % 3 == 0:
            text[k % 40] = bad[k % 9 // 3]
        rows.append((k, " ".join(text), int(k % 3 == 0)))
    rows += [(1000, None, None), (1001, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(table.filter("doc_id < 600 OR doc_id >= 1000"), "doc_id", "text", "label")
    scored = table.filter("doc_id >= 600").withColumn("score", toxicity.score(model, "text")).collect()
    right = [(r["score"] >= 0.5) == bool(r["label"]) for r in scored if r["doc_id"] < 1000]
    assert sum(right) / len(right) > 0.95 and all(0 <= r["score"] <= 1 for r in scored)
    nothing = toxicity.fit(empty.withColumn("label", F.lit(1)), "doc_id", "text", "label")
    assert table.filter(toxicity.score(nothing, "text") > 0.01).count() == 0

