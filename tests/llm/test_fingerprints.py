import random

import numpy as np
import pytest
import xxhash

from deliverlake.llm import fingerprints
from deliverlake.llm.components import connected_components


def plain_simhash(text):
    """The definition, bit by bit."""
    words = [w for w in (text or "").translate({c: c + 32 for c in range(65, 91)}).replace("\x0b", " ").replace("\x0c", " ").replace("\t", " ").replace("\r", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(edges, nodes):
    root = {n: n for n in nodes}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c", "A b C d", "É é a b c d e", "x y z\x1cq a b", "to be " * 500])
def test_simhash_follows_its_definition(text):
    assert fingerprints.simhash((text or "").encode()) % 2**64 == plain_simhash(text)


def near(prints, radius=4):
    return {(i, j) for i in range(len(prints)) for j in range(i) if (int(prints[i]) ^ int(prints[j])).bit_count() <= radius}


def clustered(rng, n):
    """Random prints, half of them few bits away from an earlier one."""
    out = []
    for _ in range(n):
        p = rng.getrandbits(64) if not out or rng.random() < 0.5 else rng.choice(out)
        for _ in range(rng.randrange(7)):
            p ^= 1 << rng.randrange(64)
        out.append(p)
    return np.array(sorted(set(out)), np.uint64)


def test_bit_sliced_distances():
    rng = random.Random(1)
    prints = clustered(rng, 128)[:64]
    planes = fingerprints.bit_planes(prints)
    for radius in range(8):
        lanes = fingerprints.lanes_within(prints, planes, np.zeros(64, int), np.full(64, 2**64 - 1, np.uint64), radius)
        found = {(i, j) for i in range(64) for j in range(i) if int(lanes[i]) >> j & 1}
        assert found == near(prints, radius)


def test_links_connect_what_brute_force_connects():
    rng = random.Random(2)
    prints = np.concatenate([clustered(rng, n) for n in (1, 2, 64, 65, 3, 300, 1, 900)])
    cuts = np.sort(np.array(rng.sample(range(1, len(prints)), 12)))
    starts = np.append(0, cuts)
    links = fingerprints.link_groups(prints, starts).T.tolist()
    group = np.searchsorted(starts, np.arange(len(prints)), "right")
    wanted = [(i, j) for i, j in near(prints) if group[i] == group[j]]
    assert all((int(prints[a]) ^ int(prints[b])).bit_count() <= 4 and group[a] == group[b] for a, b in links)
    assert groups(links, range(len(prints))) == groups(wanted, range(len(prints)))


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK", 20)  # so that buckets are dealt out as pairs of blocks
    prints = np.concatenate([clustered(random.Random(3), 500), np.array([7 ^ (1 << b) ^ (1 << c) for b in range(20) for c in range(b)], np.uint64)])
    prints = np.unique(prints)
    df = spark.createDataFrame([(int(p),) for p in prints.astype(np.int64)], "fp long")
    index = {int(p): i for i, p in enumerate(prints.astype(np.int64))}
    links = [(index[r.a], index[r.b]) for r in fingerprints.fingerprint_links(df).collect()]
    assert groups(links, range(len(prints))) == groups(near(prints), range(len(prints)))


def test_components(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 700)] + [(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)]
    edges += [(5, 5), (None, 6), (7, None), (101, 100)]
    stars = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    real = [(a, b) for a, b in edges if a is not None and b is not None]
    want = groups(real, {n for e in real for n in e})
    assert stars == {n: r for n, r in want.items() if n != r}


def test_groups_and_what_stays(spark):
    base = "the quick brown fox jumps over the lazy dog and runs away from here "
    rows = [(5, base * 9, "a"), (3, (base * 9).upper(), "b"), (9, "something else entirely " * 3, "c"), (2, None, "d"), (4, " ", "e"), (9, "something else entirely " * 3, "c"), (None, "no id here at all", "f"), (None, base * 9, "g")]
    rows.append((9, "one more text that only shares its id with another", "h"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in fingerprints.near_duplicates(docs).collect())
    assert got == [(0, 0), (0, 3), (2, 2), (3, 3), (4, 2), (5, 3), (9, 9), (9, 9), (9, 9)]
    kept = fingerprints.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.fp) for r in kept.collect()) == [(0, "f"), (2, "d"), (3, "b"), (9, "c"), (9, "h")]
    assert fingerprints.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_stays_of_a_group_without_ids(spark):
    rows = [(None, "copies of a text that has no id at all"), (None, "Copies of a text that has no id at all"), (None, "copies of a text that has no id at all"), (None, "another text entirely, also on its own")]
    kept = fingerprints.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text.lower() for r in kept) == sorted({text.lower() for _, text in rows})
