"""Near-duplicate components against comparing every pair."""

from __future__ import annotations

import random

import numpy as np

from logstats.llm import shingle_join as join


def brute_force(rows):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        n = min(5, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
    leader = {i: i for i in sets}

    def root(i):
        while leader[i] != i:
            i = leader[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                leader[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


def families(seed, count, lengths, copies):
    draw = random.Random(seed)
    word = lambda: draw.choice("abcdefgh") + str(draw.randrange(300))
    rows = []
    for _ in range(count):
        base = [word() for _ in range(draw.choice(lengths))]
        for _ in range(draw.randint(1, copies)):
            words = list(base)
            for _ in range(draw.randint(0, max(1, len(words) // 40))):
                if words:
                    words[draw.randrange(len(words))] = word()
            rows.append(" ".join(words))
            base = words if draw.random() < 0.3 else base  # chains, whose ends may be apart
    draw.shuffle(rows)
    return list(enumerate(rows))


def test_sets_hold_each_five_words_once():
    rng = random.Random(5)
    # Made up for the test: words around the lengths that are hashed in one go, and all kinds of white space.
    words = ["a", "A", "b", "\x1c", "\x85", "é" * 4, "x" * 8, "x" * 9, "x" * 64, "x" * 65, "x" * 64 + "y"]
    texts = [None, "", " \t", *("".join(rng.choice(words) + rng.choice([" ", "\n", "\t\r", "\v", "\f "]) for _ in range(rng.randrange(12)))
                              for _ in range(3000))]
    hashes = {}
    for text, found in zip(texts, join.shingle_sets(texts), strict=True):
        plain = (text or "").encode().lower().split()
        want = {tuple(plain[k : k + 5]) for k in range(max(1, len(plain) - 4))} if plain else set()
        assert len(found) == len(want) and (np.diff(found.astype(object)) > 0).all()
        if len(want) == 1:
            assert hashes.setdefault(*want, found[0]) == found[0]
    assert len(set(hashes.values())) == len(hashes)
    assert join.shingle_sets([]) == []


def test_same_as_comparing_all_pairs(docs):
    rows = families(1, 60, [1, 3, 5, 6, 8, 9, 10, 13, 20, 40, 90, 300, 1500], 8)
    rows += [(9000, None), (9001, ""), (9002, " \n"), (9003, "One two"), (9004, "one\vTWO"), (9005, "É x"), (9006, "é x")]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in join.near_duplicates(docs(rows).repartition(4)).collect()}
    assert got == brute_force(rows)


def test_a_large_family(docs):
    rows = families(2, 2, [60], 250)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in join.near_duplicates(docs(rows)).collect()}
    assert got == brute_force(rows)


def test_unlike_documents_with_a_common_passage_are_not_compared_pair_by_pair(docs, monkeypatch):
    passage = " ".join(f"common{k}" for k in range(40))
    rows = [(i, f"{passage} " + " ".join(f"own{i}x{k}" for k in range(14))) for i in range(300)]
    rows += [(1000 + i, text + " more") for i, text in rows[:5]]
    compared, links = [], join._links
    monkeypatch.setattr(join, "_links", lambda pairs, texts: compared.append(pairs.count()) or links(pairs, texts))
    got = {r["doc_id"]: r["component_id"] for r in join.near_duplicates(docs(rows)).collect()}
    assert got == {i: i % 1000 for i, _ in rows}
    assert sum(compared) < 10 * len(rows)


def test_every_similar_pair_shares_a_key():
    draw = np.random.default_rng(4)
    for size in [*range(4, 60), 100, 333, 1000]:
        for _ in range(20):
            base = draw.integers(0, 2**63, size, np.uint64)
            apart = join._most_apart(size)
            drop = draw.integers(0, apart + 1)
            other = np.r_[base[drop:], draw.integers(0, 2**63, max(0, apart - drop - (apart > 0)), np.uint64)]
            a, b = np.unique(base), np.unique(other)
            n = len(np.intersect1d(a, b))
            if 100 * n < 80 * (len(a) + len(b) - n):
                continue
            keys, whose = join.index_keys(np.array([1, 2]), [a, b])
            mine, its = ({*keys[(whose == i) | (whose == ~i)].tolist()} for i in (1, 2))
            larger, band = (1 if len(a) >= len(b) else 2), join._band(max(len(a), len(b)))
            assert len(mine & its & {*keys[whose == larger].tolist()}) > max(join.may_skip(len(s), band) for s in (a, b))


def test_keeps_one_of_each_group_and_takes_no_rows(docs):
    rows = families(3, 20, [5, 50], 5)
    table = docs([*rows, (900, None), (901, "")])
    kept = join.one_of_each_group(table)
    assert kept.columns == table.columns
    want = {root for _, root in brute_force(rows).values()} | {900, 901}
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(want)
    assert join.near_duplicates(docs([])).count() == 0
