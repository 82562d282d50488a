"""SimHash near-duplicates against comparing all pairs, with fingerprints computed bit by bit."""

import random
import re

import xxhash

from pairlens.llm.components import connected_components
from pairlens.llm.simhash_dedup import drop_near_duplicates, near_duplicates, near_links, simhash


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def _components(values, max_bits):
    """values: node -> fingerprint. Floods from the smallest node on."""
    component = {}
    for start in sorted(values):
        open_nodes = [] if start in component else [start]
        while open_nodes:
            node = open_nodes.pop()
            component[node] = start
            open_nodes += [n for n in values if n not in component and (values[n] ^ values[node]).bit_count() <= max_bits]
    return component


def test_documents_match_all_pairs(spark):
    rng = random.Random(1)
    vocabulary = ["Éa", "B c", *(f"w{i}" for i in range(300))]
    texts = [None, "", " \t", "one", "One", "two words", "ÉCLAIR"]
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.randint(3, 900))
        for _ in range(rng.choice([1, 1, 2, 5])):
            texts.append(rng.choice([" ", "\n"]).join(words))
            words = [*words]
            words[rng.randrange(len(words))] = "changed"
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    prints = {i * 3: _fingerprint(t) for i, t in enumerate(texts)}
    component = _components(prints, 4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{f:016x}", component[i]) for i, f in prints.items()}
    assert len(set(component.values())) < len(texts) - 10
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == set(component.values())


def test_no_link_is_missed_in_large_and_chained_groups(spark):
    """Fingerprints made up by flipping bits: each within the bound of its parent, and many under one key."""
    rng = random.Random(2)
    values = [rng.getrandbits(64)]
    while len(values) < 1500:
        parent = rng.choice(values[-40:]) if rng.random() < 0.97 else rng.getrandbits(64)
        for bit in rng.sample(range(64), rng.randint(1, 5)):
            parent ^= 1 << bit
        values.append(parent)
    nodes = {i: v for i, v in enumerate(dict.fromkeys(values))}
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in nodes.items()]
    links = near_links(spark.createDataFrame(signed, "node bigint, fingerprint bigint"), 4)
    found = {r.node: r.component for r in connected_components(links).collect()}
    expected = _components(nodes, 4)
    assert {i: found.get(i, i) for i in nodes} == expected
    assert 5 < len(set(expected.values())) < 1000


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 400).selectExpr("id AS a", "id - 1 AS b")
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_repeated_rows_null_ids_other_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(5, "a b", 1), (5, "a b", 1), (None, "a b", 2), (4, "A b", 3)], "doc_id bigint, text string, fingerprint int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.fingerprint) for r in kept.collect()) == [(0, 2), (4, 3)]
    assert near_duplicates(docs).filter("doc_id IS NULL AND component_id IS NULL").count() == 1
    assert near_duplicates(docs.limit(0)).count() == drop_near_duplicates(docs.limit(0)).count() == 0
    assert simhash("x " * 300_000) == _fingerprint("x x x x")
