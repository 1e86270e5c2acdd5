"""Line, document, passage and vector deduplication against brute force."""

import re

import numpy as np
from pyspark.sql import functions as F

from switchyard.llm import components, lines, near_vectors, ngram_join, substrings


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))


def edited(rng, text, edits):
    out = text.split()
    for _ in range(edits):
        out[rng.randrange(len(out))] = "changed" + str(rng.random())[2:6]
    return " ".join(out)


def odd_rows(rng):
    base = words(rng, 60)
    return [(0, None), (1, ""), (2, " \n \n"), (3, base), (4, base), (5, edited(rng, base, 1)), (6, base.upper()),
            (7, words(rng, 20000)), (8, "one two"), (9, "one two"), (10, base[:120] + "\n" + base)]


def test_lines_equal_brute_force(docs, rng):
    pool = [words(rng, rng.randrange(3, 12)) for _ in range(12)]
    rows = odd_rows(rng) + [(20 + i, "\n".join(edited(rng, rng.choice(pool), rng.randrange(3)) for _ in range(4))) for i in range(30)]
    got = {r.doc_id: r.text for r in lines.without_repeated_lines(docs(*rows)).collect()}
    seen = []
    for doc_id, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            if len(line.split()) >= 5:
                if any(lines.within_one_edit(line, s) for s in seen):
                    seen.append(line)
                    continue
                seen.append(line)
            kept.append(line)
        assert got[doc_id] == (None if text is None else "\n".join(kept)), doc_id


def test_near_documents_equal_brute_force(docs, rng):
    base = words(rng, 200)
    rows = odd_rows(rng) + [(20 + i, edited(rng, base, i % 5)) for i in range(40)]
    sets = {i: ngram_join.shingles(t).tobytes() for i, t in rows}
    ids = [i for i, _ in rows if sets[i]]
    hit = ngram_join.jaccard_links([sets[i] for i in ids], [sets[i] for i in ids])
    np.fill_diagonal(hit, False)
    want = dict(zip(ids, hit.sum(axis=1)))
    got = ngram_join.near_duplicates(docs(*rows)).collect()
    assert {r.doc_id: r.n_links for r in got} == {i: want.get(i, 0) for i, _ in rows}
    classes = {r.doc_id: r.class_id for r in got}
    assert all(classes[a] == classes[b] for k, a in enumerate(ids) for m, b in enumerate(ids) if hit[k, m])


def test_near_documents_meet_across_crowded_prefixes(docs, rng):
    # Made-up texts: each of the crowd borrows the n-grams that give the pair its label in one tree.
    first = words(rng, 2000)
    found = first.split()
    grams = [" ".join(found[i:i + 5]) for i in range(len(found) - 4)]
    items = np.concatenate([ngram_join.shingles(g) for g in grams])
    least = [int(np.argmin((items ^ (items >> np.uint64(32))) * odd)) for odd in ngram_join._ODD]
    crowd = []
    for k in range(0, len(least), ngram_join.DEPTH):
        for _ in range(40 if k % 16 else 12):
            borrowed = [grams[i] for i in least[k:k + ngram_join.DEPTH]]
            rng.shuffle(borrowed)
            crowd.append(" ".join(borrowed))
    rows = [(0, first), *enumerate(crowd, 1), (5000, edited(rng, first, 1))]
    got = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.near_duplicates(docs(*rows)).collect()}
    assert got[0] == got[5000] == (0, 1)


def test_passages_equal_brute_force(docs, rng):
    passage = words(rng, 55)
    rows = odd_rows(rng) + [(20 + i, f"{words(rng, i)}\t{passage} x {words(rng, 9)}") for i in range(25)]
    first, want = {}, {}
    for doc_id, text in rows:
        found = re.findall("[^\x20\x09-\x0d]+", text or "")
        gone = [False] * len(found)
        for k in range(len(found) - 12):
            if first.setdefault(tuple(found[k:k + 13]), doc_id) < doc_id:
                gone[k:k + 13] = [True] * 13
        want[doc_id] = (len(found), sum(gone), " ".join(w for w, g in zip(found, gone) if not g))
    got = substrings.without_repeats(docs(*rows)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == want


def test_equal_hashes_do_not_join_different_windows(monkeypatch):
    monkeypatch.setattr(substrings, "_rolled", lambda codes, size: np.zeros(len(codes) - size + 1, np.uint64))
    numbers = np.concatenate([np.arange(13), np.arange(13) + 1, np.arange(13)])
    owners = substrings.first_owner(numbers, np.array([0, 13, 26]), np.array([1, 2, 3]))
    assert owners.tolist() == [1, 2, 1]


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((6, 16))
    rows = [(i, (base[i % 6] + rng.standard_normal(16) * 0.05 * (i % 4)).tolist(), i % 2) for i in range(120)]
    rows += [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, [None] + [1.0] * 15, 1),
             (204, base[0].tolist(), None), (205, rows[0][1], 0), (206, rows[0][1], 0), (207, [1.0, 2.0], 0)]
    good = [r for r in rows if r[0] < 200 or r[0] in (205, 206)]
    unit = np.array([r[1] for r in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hit = (unit @ unit.T >= 0.98) & (np.array([r[2] for r in good])[:, None] == np.array([r[2] for r in good]))
    want = dict(zip((r[0] for r in good), hit.sum(axis=1) - 1))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = near_vectors.near_vectors(table).collect()
    assert {r.vec_id: r.n_links for r in got} == {r[0]: want.get(r[0], 0) for r in rows}
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_pairs_in_a_crowded_label_are_found(spark):
    # One label whose vectors all point one way (a mean cosine of about 0.85), with close pairs among them.
    rng = np.random.default_rng(4)
    crowd = rng.standard_normal(64) * 2.4 + rng.standard_normal((30_000, 64))
    near = crowd[:400] + rng.standard_normal((400, 64)) * 0.45
    unit = np.concatenate([crowd, near])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    true = [i for i in range(400) if unit[i] @ unit[30_000 + i] >= 0.98]
    table = spark.createDataFrame([(i, v.tolist(), 7) for i, v in enumerate(unit)], "vec_id long, embedding array<double>, label int").repartition(4)
    got = {r.vec_id: r.component_id for r in near_vectors.near_vectors(table).collect()}
    assert len(true) > 200 and np.mean([got[i] == got[30_000 + i] for i in true]) >= 0.99


def test_empty_tables(docs, spark):
    none = docs((1, "x")).limit(0)
    assert lines.without_repeated_lines(none).count() == 0
    assert ngram_join.near_duplicates(none).count() == 0
    assert substrings.without_repeats(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_vectors.near_vectors(vectors).count() == 0


def test_components_of_a_long_chain(spark):
    order = np.random.default_rng(2).permutation(200).tolist()
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(300, 301), (301, 300), (5, 5)], "a long, b long")
    got = {r.id: r.component for r in components.connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 200)}, 301: 300}


def test_stages_keep_columns_with_clashing_names(docs, spark, rng):
    clashing = {"n_lines": 7, "n_removed": 8, "n_links": 9, "class_id": 10, "id": 11, "removed": 12, "kept": 13, "n_words": 14}
    table = docs(*odd_rows(rng)).withColumns({n: F.lit(v) for n, v in clashing.items()})
    for stage in (lines.drop_repeated_lines, ngram_join.keep_one_per_class, substrings.drop_repeats):
        out = stage(spark, table, "")
        assert out.columns == table.columns
        rows = out.collect()
        assert {r.doc_id for r in rows} <= {i for i, _ in odd_rows(rng)}
        assert all(r[n] == v for r in rows for n, v in clashing.items())


def test_repeated_rows_and_rows_without_an_id(docs, spark, rng):
    base, other = words(rng, 60), words(rng, 60)
    near = edited(rng, base, 1)
    # Document 2 comes twice, and two rows have no id.
    table = docs((1, base), (2, near), (2, near), (3, base), (5, other), (None, base), (None, other))
    got = sorted(tuple(r) for r in ngram_join.near_duplicates(table).collect())
    assert got == [(1, 1, 2), (2, 1, 2), (3, 1, 2), (5, 5, 0)]
    kept = ngram_join.keep_one_per_class(spark, table, "").collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([(1, base), (5, other), (None, base), (None, other)], key=str)
