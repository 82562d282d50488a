"""Sanitising personal data, and the words that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Removing those is not always enough: a name or nickname that the corpus shows
in the documents of one address and hardly anywhere else still points to it. So
co-occurrence counts over the whole corpus estimate how much of an item's
information content a word in the same document reveals:

    disclosure(word, item) = PMI(word; item) / IC(item) = log(N * share / item) / log(N / item)

Here ``share`` is the part of the word's documents that hold the item. A word of few
documents can stand beside an item by chance, and a large corpus has many such words. So
``share`` is not the part counted, but the least one that the counts allow for at an error
of ``ERROR`` over all pairs of word and item that are judged: the more there are to judge, the
more documents it takes. A value near 1 means that the word surely appears only with that item.
Words above one threshold are generalised to a class, words above a higher one are
removed, wherever they stand in the corpus. Copies of a text are one piece of evidence.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairlens.llm import bloom
from pairlens.llm.storage import stored

# Written so that matching takes time in proportion to the text: a run of
# characters is entered once, at its start or where the last match ended, and
# possessive groups never give back what they took.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PART = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)"
IP_IN_RANGE = rf"^{PART}\.{PART}\.{PART}\.{PART}$"
LETTER = r"[\p{L}\p{N}]"
BETWEEN_WORDS = r"[^\p{L}\p{N}]++"

SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"
# Matches that are located in one run; a text's runs are then put one after the other.
RUN_MATCHES = 200
# Chance that any ordinary word of a corpus is taken for a disclosing one.
ERROR = 0.05
GENERALISE = 0.8
REMOVE = 0.95


def _is_valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(IP_IN_RANGE)
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return match.isNotNull()


def personal_data(text: Column) -> Column:
    """Valid matches of every kind, as an array of (kind, start, end, value) in the order of ``PATTERNS``.

    Positions count code points; ``end`` is exclusive. Null counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    return F.concat(*(_located(text, kind, F.lit(pattern)) for kind, pattern in PATTERNS.items()))


def _located(text: Column, kind: str, pattern: Column) -> Column:
    """Splitting a text at its matches gives what lies between them; the lengths of both add up to positions."""
    between, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, 0)
    parts = F.arrays_zip(between.alias("gap"), matches.alias("match"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["match"].alias("value"))
        return F.struct(end.alias("at"), F.when(_is_valid(kind, part["match"]), F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    nothing = F.array().cast(SPANS)

    def run(parts: Column, number: Column) -> Column:
        return F.aggregate(F.slice(parts, number * RUN_MATCHES + 1, F.lit(RUN_MATCHES)), F.struct(F.lit(0).alias("at"), nothing.alias("spans")), step)

    def put_after(state: Column, found: Column) -> Column:
        moved = F.transform(found["spans"], lambda s: s.withField("start", s["start"] + state["at"]).withField("end", s["end"] + state["at"]))
        return F.struct((state["at"] + found["at"]).alias("at"), F.array_append(state["runs"], moved).alias("runs"))

    # Arrays of one element give the parts a name, so that they are computed once.
    runs = F.transform(F.array(parts), lambda p: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(p) - 1) / RUN_MATCHES).cast("int")), lambda number: run(p, number)))[0]
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("runs"))
    found = F.aggregate(runs, begin, put_after, lambda state: F.flatten(state["runs"]))
    return F.when(F.size(matches) > 0, found).otherwise(nothing)


def _words(text: Column) -> Column:
    """The distinct words of a text in lower case."""
    return F.array_remove(F.array_distinct(F.transform(F.split(text, BETWEEN_WORDS), F.lower)), "")


def find(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, spans) for every document: what the patterns find in its text."""
    return docs.select(docs[doc_id].alias("doc_id"), personal_data(docs[text].cast("string")).alias("spans"))


def disclosure(n: int, n_item: Column, n_word: Column, n_both: Column, tests: int) -> Column:
    """How much of an item's information content a word surely reveals (see above), from document counts.

    Chernoff's inequality bounds the share from below; for a word that always stands with
    the item the bound is the exact one.
    """
    alone = n_word - n_both
    slack = F.when(alone > 0, F.least(n_both, alone * F.log(n_word / alone))).otherwise(0.0)
    log_share = F.log(n_both / n_word) - (F.log(F.lit(max(tests, 1) / ERROR)) + slack) / n_both
    return (F.log(n / n_item) + log_share) / F.log(n / n_item)


def disclosing_words(docs: DataFrame, text: str = "text", generalise: float = GENERALISE, remove: float = REMOVE) -> DataFrame:
    """(word, kind): words in lower case that disclose an item of personal data, stored; ``kind`` is ``generalise`` or ``remove``.

    All words of a document outside personal data are judged with all of its items.
    """
    n = docs.count()
    value = docs[text].cast("string")
    found = docs.select(value.alias("text"), personal_data(value).alias("spans")).filter(F.size("spans") > 0)
    item = F.transform("spans", lambda s: F.when(s["kind"] == "email", F.lower(s["value"])).otherwise(F.regexp_replace(s["value"], "[^0-9.]", "")))
    outside = _replaced(F.col("text"), F.transform("spans", _place), lambda span, first: F.lit(" "))
    evidence = found.select(F.xxhash64("text").alias("row"), F.array_distinct(item).alias("items"), _words(outside).alias("words"))
    found = stored(evidence.groupBy("row").agg(F.first("items").alias("items"), F.first("words").alias("words")), "personal-data")

    tests = found.agg(F.sum(F.size("items").cast("long") * F.size("words"))).first()[0] or 0
    items = found.select("row", F.explode("items").alias("item"))
    # An item too rare to be disclosed even by a word that stands in all of its documents and nowhere else needs no counts.
    counted, best = F.col("n_item"), lambda c: disclosure(n, c, c, c, tests)
    per_item = stored(items.groupBy("item").agg(F.count("*").alias("n_item")).filter((counted < n) & (best(counted) >= generalise)), "items")
    judged = items.join(per_item, "item")
    words = found.join(judged.select("row").distinct(), "row", "left_semi").select("row", F.explode("words").alias("word"))
    per_word = _document_counts(docs, text, words.select("word").distinct())
    both = words.join(per_word, "word").join(judged, "row").groupBy("item", "word", "n_item", "n_word").agg(F.count("*").alias("n_both"))
    score = disclosure(n, counted, F.greatest("n_word", "n_both"), F.col("n_both"), tests)
    kinds = F.when(score >= remove, "remove").when(score >= generalise, "generalise")
    return stored(both.select("word", kinds.alias("kind")).filter("kind IS NOT NULL").groupBy("word").agg(F.max("kind").alias("kind")), "disclosing-words")


def _document_counts(docs: DataFrame, text: str, words: DataFrame) -> DataFrame:
    """(word, n_word): in how many documents each of the given words stands.

    A Bloom filter of the words passes over all others before anything is shuffled.
    """
    words = stored(words, "words")
    if not (listed := words.count()):
        return words.withColumn("n_word", F.lit(0).cast("long"))
    bits = bloom.filter_bits(listed)
    every = docs.select(F.explode(_words(docs[text].cast("string"))).alias("word"))
    maybe = bloom.mark(every, F.col("word"), bloom.membership_filter(words, "word", bits), bits).filter("maybe").select("row.word")
    return maybe.groupBy("word").agg(F.count("*").alias("n_word")).join(words, "word", "left_semi")


def _with_findings(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(row, spans, words): every document, its personal data, and all places of disclosing words outside of it."""
    telling = disclosing_words(docs, text)
    value = docs[text].cast("string")
    if telling.isEmpty():
        return docs.select(F.struct("*").alias("row"), personal_data(value).alias("spans"), F.array().cast(SPANS).alias("words"))
    # Rows that share a key also share their words, which are to be replaced wherever they stand.
    keyed = docs.select(F.struct("*").alias("row"), value.alias("text"), F.xxhash64(docs[doc_id], value).alias("key"))
    bits = bloom.filter_bits(telling.count())
    every = keyed.select("key", F.explode(F.array_distinct(F.split("text", BETWEEN_WORDS))).alias("written"))
    maybe = bloom.mark(every, F.lower("written"), bloom.membership_filter(telling, "word", bits), bits).filter("maybe").select("row.*")
    listed = maybe.withColumn("word", F.lower("written")).join(telling, "word").groupBy("key").agg(
        *(F.collect_set(F.when(F.col("kind") == kind, F.col("written"))).alias(kind) for kind in ("remove", "generalise")))
    listed = stored(listed, "listed-words")
    near, rest = bloom.split(keyed, "key", listed.select("key"))
    spans = personal_data(F.col("text")).alias("spans")

    def places(kind: str) -> Column:
        pattern = F.concat(F.lit(f"(?<!{LETTER})(?:"), F.array_join(kind, "|"), F.lit(f")(?!{LETTER})"))
        return F.when(F.size(kind) > 0, _located(F.col("text"), kind, pattern)).otherwise(F.array().cast(SPANS))

    near = near.join(listed, "key", "left").select("row", spans, F.concat(places("remove"), places("generalise")).alias("words"))
    apart = F.filter("words", lambda w: ~F.exists("spans", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))
    return near.withColumn("words", apart).unionByName(rest.select("row", spans, F.array().cast(SPANS).alias("words")))


def findings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, spans, words) for every document: personal data, and the words that disclose some, here or elsewhere."""
    return _with_findings(docs, doc_id, text).select(
        F.col("row")[doc_id].alias("doc_id"), "spans",
        F.transform("words", lambda w: F.struct(w["kind"].alias("kind"), w["start"].alias("start"), w["end"].alias("end"))).alias("words"))


def sanitise(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with personal data and disclosing words replaced in ``text``; all other columns stay.

    Personal data becomes ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``. A
    disclosing word is removed, or generalised to ``[NAME]`` if it has an initial
    capital, ``[NUMBER]`` if it starts with a digit and ``[WORD]`` otherwise. A null text stays null.
    """
    def label(span: Column, first: Column) -> Column:
        return (F.when(span["kind"] == "remove", "")
                .when(span["kind"] == "generalise", F.when(first.rlike(r"\p{Lu}"), "[NAME]").when(first.rlike(r"\p{N}"), "[NUMBER]").otherwise("[WORD]"))
                .otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))

    spans = F.transform(F.concat("spans", F.coalesce("words", F.array().cast(SPANS))), _place)
    clean = _replaced(F.col("row")[text], spans, label)
    return _with_findings(docs, doc_id, text).select(F.col("row").withField(text, clean).alias("row")).select("row.*")


def _place(span: Column) -> Column:
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"))


def _replaced(text: Column, spans: Column, label: Callable[[Column, Column], Column]) -> Column:
    """The text with ``label(span, first character)`` in place of every (start, end, kind)."""
    def step(state: Column, span: Column) -> Column:
        """Move what stands before the span to ``done`` and put a label for it; overlapping spans share one label."""
        gap = F.greatest(span["start"] - state["at"], F.lit(0))
        end = F.greatest(span["end"], state["at"])
        first = F.substring(state["rest"], gap + 1, F.lit(1))
        fresh = span["start"] >= state["at"]
        return F.struct(end.alias("at"), F.substr(state["rest"], end - state["at"] + 1).alias("rest"),
                        F.concat(state["done"], F.left(state["rest"], gap), F.when(fresh, label(span, first)).otherwise("")).alias("done"))

    begin = F.struct(F.lit(0).alias("at"), text.alias("rest"), F.lit("").alias("done"))
    changed = F.aggregate(F.array_sort(spans), begin, step, lambda s: F.concat(s["done"], s["rest"]))
    return F.when(F.size(spans) > 0, changed).otherwise(text)
