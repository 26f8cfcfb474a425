"""Find and remove personal data, and terms that give a protected value away, in DataFrame functions only.

Patterns find the base spans: email addresses, IP addresses, card and phone
numbers.  A term can identify such a value, or its mail domain or network, as
well: where the corpus shows that a term seldom occurs without it, the term's
disclosure (in bits) is high and it is removed wherever it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.operators.joins import broadcast_if_small
from roadflow.session import cut_lineage

NAME = "A-Za-z0-9._%+-"
# The look-behinds keep a long run of name characters or digits from being tried again at each character.
PATTERNS = {
    "email": rf"(?:(?<![{NAME}])|\G)[{NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GUARDS = {"email": "@", "phone": "+"}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
TERM = r"(?<![\p{L}\p{N}])[\p{L}\p{N}]++"
LEAST_CONTEXTS = 5
LEAST_CONTEXT_SHARE = 0.5
LEAST_SHARE = 0.5
LEAST_BITS = 3.0
_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), body), 0)


def located(text: Column, pattern: str, kind: str) -> Column:
    """Every valid match of ``pattern`` with its place in code points, from the matches and the text between them."""
    state = f"struct<at:int,spans:{_SPANS}>"

    def walk(parts: Column) -> Column:
        def step(done: Column, i: Column) -> Column:
            match = F.get(parts["matches"], i)
            start = done["at"] + F.length(F.get(parts["gaps"], i))
            span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(match)).alias("end"), match.alias("value"))
            spans = F.when(valid(match, kind), F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
            return F.struct((start + F.length(match)).alias("at"), spans.alias("spans")).cast(state)

        numbers = F.sequence(F.lit(0), F.size(parts["matches"]) - 1)
        start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans")).cast(state)
        return F.aggregate(numbers, start, step, lambda done: done["spans"])

    none = F.array().cast(_SPANS)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return bind(matches, lambda m: F.when(~F.exists(m, lambda value: valid(value, kind)), none).otherwise(
        bind(F.struct(m.alias("matches"), F.split(text, pattern, -1).alias("gaps")), walk)))


def valid(value: Column, kind: str) -> Column:
    """Whether a match keeps the rules of its kind beyond the pattern."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.rlike(value, F.lit(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """All base spans of a whole text: by kind in the order of PATTERNS, then by start.  Null texts have none."""
    def of(kind: str, pattern: str) -> Column:
        possible = F.contains(text, F.lit(GUARDS[kind])) if kind in GUARDS else F.rlike(text, F.lit("[0-9]"))
        return F.when(possible, located(text, pattern, kind)).otherwise(F.array().cast(_SPANS))

    return F.concat(*(of(kind, pattern) for kind, pattern in PATTERNS.items()))


def entities(spans: Column) -> Column:
    """What the base spans of a text protect: each value, and the mail domain, network, card issuer or phone area it belongs to."""
    def of(span: Column) -> Column:
        value, digits = F.lower(span["value"]), F.regexp_replace(span["value"], "[^0-9]", "")
        wider = F.when(span["kind"] == "email", F.regexp_extract(value, "@(.*)$", 1)).when(
            span["kind"] == "ip", F.substring_index(value, ".", 2)).otherwise(F.substring(digits, 1, 6))
        return F.transform(F.array(value, wider), lambda v: F.concat_ws(":", span["kind"], v))

    return F.array_distinct(F.flatten(F.transform(spans, of)))


def revealing_terms(documents: DataFrame) -> DataFrame:
    """The terms that disclose a protected entity, in each text that holds them: (text_key, terms).

    With n texts in all, a term in t of them, an entity in v and both together
    in b, the disclosure is log2((b / t) / (v / n)).  Whole texts count, and
    equal ones count once.  A term must also have different neighbours in
    LEAST_CONTEXTS places and in LEAST_CONTEXT_SHARE of the texts, so near
    copies of one text prove nothing.
    Terms are dropped as early as a bound shows that they can't reach
    LEAST_SHARE, so only few meet the entities.
    """
    outside = without_spans(F.col("text"), F.col("spans"), lambda span: F.lit(" "))
    words = F.split(F.lower(outside), r"[^\p{L}\p{N}]+")
    hashes = F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))
    # Copies stay where they are, as moving all words to find them would take more space than the texts.
    texts = cut_lineage(documents.select("text_key", hashes.alias("hashes")))
    repeated = cut_lineage(texts.groupBy("text_key").agg(F.count("*").alias("copies")).filter("copies > 1"))
    holders = documents.filter(F.size("spans") > 0).dropDuplicates(["text_key"])
    holders = cut_lineage(holders.select("text_key", entities(F.col("spans")).alias("entities"), words.alias("words")))

    neighbours = F.xxhash64(F.get("words", F.col("place") - 1), F.get("words", F.col("place") + 1))
    placed = holders.select("text_key", "entities", "words", F.posexplode("words").alias("place", "term")).select(
        "text_key", "entities", "term", neighbours.alias("context")).filter("term != ''")
    contexts = F.count_distinct("context")
    recurring = placed.groupBy("term").agg(contexts.alias("contexts"), F.count_distinct("text_key").alias("with_any"))
    recurring = cut_lineage(recurring.filter(F.col("contexts") >= LEAST_CONTEXTS).select(F.xxhash64("term").alias("hash"), "term", "with_any"))
    uses = texts.join(broadcast_if_small(repeated), "text_key", "left").select("copies", F.explode("hashes").alias("hash"))
    uses = uses.join(broadcast_if_small(recurring.select("hash")), "hash", "left_semi").groupBy("hash", "copies").agg(F.count("*").alias("n"))
    uses = uses.groupBy("hash").agg(F.sum(F.expr("n div coalesce(copies, 1)")).alias("with_term"))
    likely = cut_lineage(recurring.join(uses, "hash").filter(F.col("with_any") >= LEAST_SHARE * F.col("with_term")))

    values = holders.select(F.explode("entities").alias("entity")).groupBy("entity").agg(F.count("*").alias("with_value"))
    pairs = placed.join(likely, "term").select("text_key", "context", "term", "hash", "with_term", F.explode("entities").alias("entity"))
    pairs = pairs.groupBy("entity", "term", "hash", "with_term").agg(contexts.alias("contexts"), F.count_distinct("text_key").alias("both"))
    share = F.col("both") / F.col("with_term")
    bits = F.log2(share * texts.select("text_key").distinct().count() / F.col("with_value"))
    several = F.col("contexts") >= F.greatest(F.lit(LEAST_CONTEXTS), LEAST_CONTEXT_SHARE * F.col("both"))
    flagged = pairs.filter(several).join(values, "entity").filter((share >= LEAST_SHARE) & (bits >= LEAST_BITS))
    flagged = cut_lineage(flagged.select("hash", "term").distinct())
    return texts.select("text_key", F.explode("hashes").alias("hash")).join(flagged, "hash").groupBy("text_key").agg(
        F.collect_set("term").alias("terms"))


def find_private(documents: DataFrame) -> DataFrame:
    """Add ``spans`` (kind, start, end, value) to documents that have a ``text``: base spans, then revealing terms wherever they occur.

    Null texts count as empty and equal texts get equal spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = documents.withColumn("spans", base_spans(text)).withColumn("text_key", F.xxhash64(text, F.length(text)))
    terms = cut_lineage(revealing_terms(keyed.select("text_key", text.alias("text"), "spans"))).withColumnRenamed("text_key", "_key")
    joined = keyed.join(terms, F.col("text_key") == F.col("_key"), "left")
    lowered = F.transform(located(text, TERM, "term"), lambda t: t.withField("value", F.lower(t["value"])))
    revealing = F.filter(lowered, lambda t: F.array_contains("terms", t["value"]))
    spans = F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.concat("spans", revealing))
    return joined.withColumn("spans", spans).drop("text_key", "_key", "terms")


def _bracketed(span: Column) -> Column:
    return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))


def without_spans(text: Column, spans: Column, shown=_bracketed) -> Column:
    """The text with each span replaced by what is ``shown`` for it; overlapping spans leave the first one's."""
    by_place = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def rebuilt(sorted_spans: Column) -> Column:
        def reached(i: Column) -> Column:
            return F.coalesce(F.array_max(F.transform(F.slice(sorted_spans, F.lit(1), i), lambda s: s["end"])), F.lit(0))

        def part(span: Column, i: Column) -> Column:
            return bind(reached(i), lambda at: F.when(span["start"] < at, "").otherwise(
                F.concat(F.substr(text, at + 1, span["start"] - at), shown(span))))

        return F.concat(F.array_join(F.transform(sorted_spans, part), ""), F.substr(text, reached(F.size(sorted_spans)) + 1))

    return F.when(F.size(spans) == 0, text).otherwise(bind(by_place, rebuilt))


def sanitize(documents: DataFrame) -> DataFrame:
    """Documents with personal data and revealing terms replaced in ``text``; all columns stay."""
    others = F.struct(*(c for c in documents.columns if c != "text")).alias("others")  # so that no name clashes
    found = find_private(documents.select(others, "text"))
    clean = without_spans(F.col("text"), F.col("spans")).alias("text")
    return found.select(*(clean if c == "text" else F.col("others")[c].alias(c) for c in documents.columns))


def private_spans(spark, folder: str) -> DataFrame:
    """Counts, digest and places of the personal data in every document."""
    found = find_private(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
