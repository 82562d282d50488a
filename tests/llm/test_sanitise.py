"""Personal data against Python's regular expressions; words that disclose it. All data here is made up for the test."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from pairlens.llm.sanitise import ERROR, disclosing_words, disclosure, find, findings, sanitise

KINDS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _expected(text):
    out = []
    for kind, pattern in KINDS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None,
                     "card": 13 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if valid:
                out.append((kind, m.start(), m.end(), m[0]))
    return out


def test_spans_match_plain_patterns(spark):
    rng = random.Random(12)
    parts = ["a@b.co", "x.y+z@mail-1.example.org", "@", ".", "_", " ", "🙂", "é", "1.2.3.4", "256.1.1.1", "001.2.3.004", "10.0.0.1.7", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+49 (30) 1234-5678", "+1", "++44 20 7946 0000", "-", "(", "7", "\n", "a@b@c.de", "+", "12", "0.0.0.0"]
    texts = [None, "", "x" * 2000 + "a@b.co", "1 " * 2000, "a." * 1000, "+1" + " " * 2000 + "2", "1." * 5000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(1500)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, spans int")
    found = {r.doc_id: [(s.kind, s.start, s.end, s.value) for s in r.spans] for r in find(docs).collect()}
    for i, t in enumerate(texts):
        assert found[i] == _expected(t), (t or "")[:100]


def test_very_long_texts(spark):
    """Each would take hours if matching tried every start of a long run."""
    texts = ["x" * 300_000 + "a@b.co", "1 " * 300_000, "a." * 200_000, "+1" + " " * 200_000 + "2", "1." * 40_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find(docs).collect()}
    assert found == {0: [("email", 0, 300_006)], 1: [], 2: [], 3: [], 4: [("ip", i, i + 7) for i in range(0, 80_000, 8)]}


def test_data_and_disclosing_words_are_replaced(spark):
    """A name that stands with one address in fifteen texts goes everywhere; rare words beside an address stay."""
    filler = "we met some other people and talked about the weather. " * 5
    texts = [f"Zorbax said: {filler} please write to zb@mail.example by day {i}" for i in range(15)]
    texts += [f"{filler} Rareword{i} said please write to box{i}@mail.example by day {i}" for i in range(60)]
    texts += ["nothing here", None, "Call +49 30 1234567, card 4111 1111 1111 1111 or 10.0.0.1.", "I saw ZORBAX, or was it zorbaxes?"]
    texts += [f"{filler} said i saw or was it please write to by day {i % 15}" for i in range(3000)]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id bigint, text string, words string")
    clean = sanitise(docs)
    assert clean.schema == docs.schema
    got = {r.doc_id: r.text for r in clean.collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        if i < 15:
            assert got[i] == f"[NAME] said: {filler} please write to [EMAIL] by day {i}"
        elif i < 75:
            assert got[i] == re.sub(r"box[0-9]+@mail.example", "[EMAIL]", t)
        elif i not in (77, 78):
            assert got[i] == t
    assert got[77] == "Call [PHONE], card [CARD] or [IP]."
    assert got[78] == "I saw [NAME], or was it zorbaxes?"
    words = {r.doc_id: [(w.start, w.end) for w in r.words] for r in findings(docs).filter("doc_id IN (0, 20, 78)").collect()}
    assert words == {0: [(0, 6)], 20: [], 78: [(6, 12)]}


def _least_share(both, word, error):
    """The least share of a word's documents for which ``both`` of them holding the item has at least this chance, by bisection."""
    low, high = 0.0, 1.0
    for _ in range(60):
        p = (low + high) / 2
        chance = sum(math.comb(word, k) * p ** k * (1 - p) ** (word - k) for k in range(both, word + 1))
        low, high = (p, high) if chance < error else (low, p)
    return low


def test_disclosure_never_exceeds_the_exact_confidence_bound(spark):
    cases = [(n_item, n_word, n_both) for n_item in (5, 20) for n_word in (1, 5, 12, 40) for n_both in (1, 4, 12, 20) if n_both <= min(n_item, n_word)]
    table = spark.createDataFrame(cases, "n_item int, n_word int, n_both int")
    scores = table.select("*", disclosure(5000, F.col("n_item"), F.col("n_word"), F.col("n_both"), 1000).alias("score")).collect()
    for r in scores:
        share = _least_share(r.n_both, r.n_word, ERROR / 1000)
        exact = math.log(5000 * share / r.n_item) / math.log(5000 / r.n_item)
        assert r.score <= exact + 1e-9
        if r.n_both == r.n_word:
            assert math.isclose(r.score, exact, rel_tol=1e-6)


def test_words_equal_a_count_over_all_pairs(spark):
    rng = random.Random(8)
    texts = []
    for i in range(900):
        who = rng.randrange(12)
        words = rng.choices([f"w{k}" for k in range(40)], k=6) + ([f"name{who}"] if rng.random() < 0.95 else [])
        texts.append(" ".join(words) + (f" p{who}@mail.example" if who < 6 else f" n{i}"))
    texts += texts[:50]
    item = [set(re.findall(KINDS["email"].replace("(", "(?:"), t)) for t in texts]
    words = [set(re.sub(r"\S+@\S+", "", t).split()) for t in texts]
    once = {t: i for i, t in enumerate(texts) if item[i]}.values()
    tests = sum(len(item[i]) * len(words[i]) for i in once)
    expected = set()
    for a in set().union(*item):
        own = [i for i in once if a in item[i]]
        for w in set().union(*(words[i] for i in own)):
            both, n_word = sum(w in words[i] for i in own), sum(w in x for x in words)
            alone = n_word - both
            slack = min(both, alone * math.log(n_word / alone)) if alone else 0
            share = math.log(both / n_word) - (math.log(tests / ERROR) + slack) / both
            if 1 + share / math.log(len(texts) / len(own)) >= 0.5:
                expected.add(w)
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.word for r in disclosing_words(docs, generalise=0.5).collect()} == expected != set()


@pytest.mark.parametrize("rows", [[], [(1, "a@b.co"), (1, "a@b.co"), (None, "a@b.co")]])
def test_repeated_rows_null_ids_and_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert findings(docs).filter(F.size("spans") == 1).count() == len(rows)
    assert [r.text for r in sanitise(docs).collect()] == ["[EMAIL]"] * len(rows)
