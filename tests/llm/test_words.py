"""Token counts, fill-in-the-middle examples and spelling variants against
plain versions on small made-up texts."""

import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from switchyard.llm import fill_in_middle as fim
from switchyard.llm import spelling, token_counts

ODD = [None, "", " ", "  ", "\n", " a", "a ", "a  b", "a \n b", "\n\n", "x\n a\n", "▁a▁▁b", "日本語 🙂 é\ttab\r\n x",
       "<s> </s>", "a" * 300, "a\x00b", " \n \n  \n", "word " * 5000, "<P> marked\n", "one\ntwo\nthree", "one\ntwo\nthree\n"]
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_rows(spark, texts=ODD):
    """Texts with ids, then repeated ids, a null id and columns named like results."""
    rows = [(i, t, 1, "mine") for i, t in enumerate(texts)] + [(3, "again\nhere", 1, "mine"), (3, "again\nhere", 1, "mine"), (None, "no id\n", 1, "mine")]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, form string"), [r[:2] for r in rows]


def test_token_counts_equal_the_library(spark):
    docs, rows = odd_rows(spark)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    got = token_counts.with_token_counts(docs, MODEL, limit=100).collect()
    want = [(i, len((t or "").encode()), n := len(library.encode(t or "")), n > 100) for i, t in rows]
    assert Counter(map(tuple, got)) == Counter(want)
    assert token_counts.with_token_counts(docs.limit(0), MODEL).collect() == []


def test_words_are_counted_when_a_worker_forgets():
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    known = token_counts.WordLengths(MODEL, {"a": 1}, recent=2)
    for text in ODD[1:] * 2:
        assert known.count(text) == len(library.encode(text))


def test_frequent_words_are_the_most_frequent(spark):
    docs = spark.createDataFrame([("red red green",), ("red blue blue green red",), (None,)], "text string").repartition(3)
    assert token_counts.frequent_words(docs, size=2) == ["red", "blue"]


@pytest.mark.parametrize("suffix_first", [0, 100])
def test_rearranged_texts_and_back(spark, suffix_first):
    docs, rows = odd_rows(spark)
    found = fim.fill_in_middle(docs, suffix_first=suffix_first)
    got = found.withColumn("back", fim.restored(found.form, found.output)).collect()
    assert Counter((r.doc_id, r.back) for r in got) == Counter((i, t or "") for i, t in rows)
    for r in got:
        lines = re.findall(r"[^\n]*\n|[^\n]+", r.back)
        assert r.lines == len(lines)
        if r.form == "plain":
            assert r.output == r.back and r.prefix is None and (not r.back or "<P>" in r.back)
            continue
        assert r.form == ("spm" if suffix_first else "psm")
        ends = np.cumsum([0] + [len(line) for line in lines]).tolist()
        assert r.prefix in ends and r.prefix + r.middle in ends
        prefix, middle, suffix = r.back[:r.prefix], r.back[r.prefix:r.prefix + r.middle], r.back[r.prefix + r.middle:]
        assert r.output == (f"<S>{suffix}<P>{prefix}<M>{middle}" if suffix_first else f"<P>{prefix}<S>{suffix}<M>{middle}")
    assert fim.fill_in_middle(docs, rate=0).where("form <> 'plain'").isEmpty()
    assert fim.fill_in_middle(docs.limit(0)).collect() == []


def test_every_cut_is_found_with_small_chunks(rng):
    shared = "".join(rng.choices("abcé\n🙂 ", k=3000))
    texts = ["".join(rng.choices("xyü\n", k=rng.randrange(1, 90))) + shared[rng.randrange(500):] for _ in range(40)] + ["a" * 5000, "é"]
    cutter = fim.LineCutter(size=64, longest=300, remembered=20_000)
    draws = [(rng.randrange(1 << 32), rng.randrange(1 << 32)) for _ in texts]
    for text, (a, b), found in zip(texts, draws, cutter.cut_all(texts, *zip(*draws))):
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        low, high = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
        assert found == (len(lines), len("".join(lines[:low])), len("".join(lines[low:high])))


def test_shared_passages_give_shared_chunks(rng):
    shared = "".join(rng.choices("abcdefgh \n", k=20_000))
    cutter = fim.LineCutter(size=256)
    cutter.cut_all([shared], [1], [2])
    before = len(cutter.chunks)
    cutter.cut_all([f"intro {i} {shared}" for i in range(20)], [1] * 20, [2] * 20)
    assert len(cutter.chunks) - before <= 3 * 20


def one_edit(a: str, b: str) -> bool:
    """One letter inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def spelling_by_brute_force(texts, min_letters, min_count, ratio):
    counts = Counter(w.translate(spelling.LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    near = {w: sorted((-words[v], v) for v in words if one_edit(w, v)) for w in words}
    form = {w: found[0][1] for w, found in near.items() if found and -found[0][0] >= ratio * words[w]}
    rows = set()
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(near[w]), words.get(form.get(w))))
    return rows


def test_spelling_forms_equal_brute_force(spark, rng):
    # Made-up words: chains of ever more frequent neighbours, ties, and a very long run.
    base = ["".join(rng.choices("abcdeé", k=rng.randrange(3, 7))) for _ in range(25)]
    words = [w for w in base for _ in range(rng.choice([1, 6, 40]))]
    for w in base * 3:
        at = rng.randrange(len(w))
        words += [w[:at] + rng.choice(["", "x", "É", w[at] * 2]) + w[at + 1:]] * rng.choice([1, 3, 20])
    words += ["chain"] * 400 + ["chaim"] * 60 + ["caim"] * 9 + ["caimo"] + ["z" * 20_000] + ["z" * 19_999] * 9 + ["Tie"] * 5 + ["tia"] * 5 + ["TIO"]
    rng.shuffle(words)
    texts = [None, "", "1 2 3"] + [" ".join(words[i:i + 9]) for i in range(0, len(words), 9)]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n long, word string").repartition(3)
    got = spelling.spelling_forms(docs, min_letters=3, min_count=1, ratio=5)
    want = spelling_by_brute_force(texts, 3, 1, 5)
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)
    assert ("caimo", "caim", "chain", 1, 1, 9) in want


def test_spelling_of_no_texts(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], "text string")).collect() == []
