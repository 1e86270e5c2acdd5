"""Quality, packing, page text, licences, fingerprints and pieces."""

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from switchyard.llm import fingerprints, html_text, licences, packing, pieces, quality
from switchyard.llm.words import IdTable, WordTokenizer

TEXTS = ["", "Hello   world  ", "It's ΣΑΣ. b 12.5%", "a\x1cb\x85c\n\n日本語 🙂 é", " " * 37 + "y", "<|endoftext|> x", "a" * 300]


def test_word_ids_equal_the_tokenizer():
    path = packing.tokenizer_file()
    ours, theirs = WordTokenizer(path, limit=4), Tokenizer.from_file(path)
    for text in TEXTS * 2:
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == theirs.encode(text, add_special_tokens=False).ids


def test_word_ids_of_odd_letters_and_after_forgetting():
    path = packing.tokenizer_file()
    ours, theirs = WordTokenizer(path), Tokenizer.from_file(path)
    # Made-up texts with control characters, rare letters and white space at the ends.
    for text in ["a\x1cb\x1d d", "İstanbul Ǆ ß ﬁ K", "\x00 \x7f~  x\u3000y", "'S it'LL a'd1٣Ⅷ", "\n a  b \t", " "]:
        for _ in range(2):
            assert np.frombuffer(ours.encode(text), "<u4").tolist() == theirs.encode(text, add_special_tokens=False).ids
            ours.forget()
            assert not ours.words and not ours.chunks


def test_ids_of_many_keys_are_joined_at_once():
    table = IdTable()
    assert table.add(["a", "b"], np.array([5, 6, 7], "<u4"), np.array([1, 3])).tolist() == [0, 1]
    assert table.add(["none", "c"], np.array([8], "<u4"), np.array([0, 1])).tolist() == [2, 3]
    rows = table.find(["c", "none", "b", "c", "other"])
    assert rows.tolist() == [3, 2, 1, 3, -1]
    ids, ends = table.join(rows[:4])
    assert ids.tobytes() == np.array([8, 6, 7, 8], "<u4").tobytes() and ends.tolist() == [1, 1, 3, 4]


def test_word_ids_of_texts_encoded_together():
    path = packing.tokenizer_file()
    ours, theirs = WordTokenizer(path), Tokenizer.from_file(path)
    for texts in (TEXTS, ["é b é", *TEXTS[::-1], "new Ünder hello"], ["", ""]):
        expected = [theirs.encode(text, add_special_tokens=False).ids for text in texts]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in ours.encode_all(texts)] == expected


def test_pieces_equal_the_library_and_decode():
    codec = pieces.PieceCodec.load(pieces.model_file())
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.model_file())
    for text in TEXTS:
        assert codec.encode(text).tolist() == library.encode(text)
        assert codec.decode(codec.encode(text).tolist()) == text


def test_unigram_path_has_the_best_score():
    names = ["▁", "a", "b", "ab", "▁a", "ba", "▁ab"]
    codec = pieces.PieceCodec(names, [-3.0, -2.0, -2.0, -2.5, -4.0, -1.0, -9.0], "n" * 7, merges=False)
    assert [names[i] for i in codec.encode("aba")] == ["▁a", "ba"]


def test_packing_keeps_every_token_once(docs, rng):
    texts = [(i, " ".join(rng.choices(["red", "green", "blue", "cat", "dog", "sun"], k=rng.randrange(900)))) for i in range(60)]
    rows = texts + [(90, None), (91, ""), (92, "word " * 30000)]
    got = packing.pack(docs(*rows), packing.tokenizer_file(), docs_per_shard=20).collect()
    theirs = Tokenizer.from_file(packing.tokenizer_file())
    by_doc, by_sequence = {}, {}
    for r in got:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc_id, text in rows:
        found = sorted(by_doc[doc_id], key=lambda r: r.start)
        assert [r.start for r in found] == np.cumsum([0] + [r.length for r in found])[:-1].tolist()
        ids = np.frombuffer(b"".join(r.tokens for r in found), "<u4").tolist()
        assert ids == theirs.encode(text or "", add_special_tokens=False).ids + [2]
    for found in by_sequence.values():
        found.sort(key=lambda r: r.offset)
        assert [r.offset for r in found] == np.cumsum([0] + [r.length for r in found])[:-1].tolist()
        assert sum(r.length for r in found) <= packing.WINDOW
    assert sum(sum(r.length for r in s) < packing.WINDOW for s in by_sequence.values()) <= len({r.shard for r in got})


def test_quality_on_held_out_rows(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    found = quality.quality_scores(spark, root).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in found]) > 0.97


@pytest.mark.parametrize("good", [[], [True] * 3, [False] * 3, [True, False] * 2])
def test_quality_of_few_labels(good):
    model = quality.fit([quality.features(t) for t in ("a b c", "x! x! x!", "", "d e")][:len(good)], np.array(good, bool))
    assert all(0 <= model.score(t) <= 1 for t in (None, "", "a b c"))


def test_page_text_without_its_surroundings():
    # A made-up page with the usual surroundings of an article.
    page = """<body><header><h1>Site</h1></header><div id="cookie-notice">We use</div><main><article class="post-12">
    <header><h1>T &amp; x</h1></header><p>Hello <b>wor</b>ld<p>two<br>three<div class="share">send</div><ul><li>a<li>b</ul>
    <form>in<input></form><div class="comments"><p>nice</p></div></article><aside>side</aside></main><footer>f</footer>"""
    assert html_text.Page(page).text([]) == "T & x Hello world two three a b"


@pytest.mark.parametrize("page", [
    "<article><h1>Title</h1><div class='content'>{}</div><div class='more'>End</div></article>",
    "<main><h1>Title</h1><article><div>{}</div></article><section>End</section></main>",
    "<div id='page'><h1>Title</h1><div class='content'>{}</div><div class='more'>End</div></div>",
    "<h1>Title</h1><div class='content'>{}</div><p>End</p>"])
def test_title_and_sections_beside_the_main_container(page):
    story = ("story " * 50).strip()
    found = html_text.Page(f"<body><nav>menu</nav>{page.format(story)}<footer>f</footer></body>")
    assert found.text([]) == found.text([found.paths[found.main()]]) == f"Title {story} End"


@pytest.mark.parametrize("icon", ["<svg class='i'/>", "<svg />", "<svg>", "<svg><text>x</text></svg>", "<math/>"])
def test_text_behind_an_icon_and_in_a_formula(icon):
    formula = "<math><semantics><mrow><mi>a</mi><mo>=</mo><mn>2</mn></mrow><annotation>a=2</annotation></semantics></math>"
    assert html_text.Page(f"<article><p>One {icon} two {formula} three</p><p>four</p></article>").text([]) == "One two a=2 three four"


@pytest.mark.parametrize("page", [None, "", "<", "<!--", "<script>x", "</p></div>", "<div>" * 5000, "</x>" * 5000])
def test_broken_pages(page):
    assert html_text.Page(page).text([]) in ("", "<")


def test_host_outvotes_one_page(spark):
    def page(body, more):
        return f"<body><div class='story'>{body}</div><div class='x9'>{more}</div>"
    rows = [(i, "http://h.example/a", page("story text " * 20, "odd")) for i in range(5)]
    rows += [(9, "http://h.example/b", page("story text " * 5, "odd " * 10)), (10, None, None), (11, "no url", "<p>alone")]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[9] == ("story text " * 5).strip()
    assert got[10] == "" and got[11] == "alone"


def test_licences(docs):
    text = dict(enumerate(t for _, t in licences.TEMPLATES))
    rows = [(i, f"Some words before it.\n{t}" if "\n" not in t else t) for i, t in text.items()]
    rows += [(50, None), (51, ""), (52, "the quick brown fox " * 40), (53, "released under the mit licence... or not at all, who knows")]
    got = {r.doc_id: r for r in licences.licences(docs(*rows)).collect()}
    assert [got[i].licence for i in text] == [name for name, _ in licences.TEMPLATES]
    assert all(got[i].licence is None and got[i].dice == 0 and got[i].found == [] for i in (50, 51, 52, 53))


def test_full_licences_match_however_they_are_wrapped(docs):
    full = [(name, text) for name, text in licences.TEMPLATES if len(text) > 5000]
    rows = [(i, text) for i, (_, text) in enumerate(full)] + [(100 + i, " ".join(text.split())) for i, (_, text) in enumerate(full)]
    got = {r.doc_id: (r.licence, r.dice) for r in licences.licences(docs(*rows)).collect()}
    assert len(full) >= 8 and all(got[i] == got[100 + i] == (name, 1.0) for i, (name, _) in enumerate(full))


def test_licence_of_several_paragraphs_inside_a_document(docs):
    mit = next(t for name, t in licences.TEMPLATES if name == "MIT" and "\n\n" in t)
    around = "\n\n".join(f"Part {i} tells how to set up the tool and what each of its many options is for." for i in range(30))
    got = {r.doc_id: r for r in licences.licences(docs((1, f"{around}\n\n{mit}"), (2, f"{mit}\n \n\n{around}"), (3, around))).collect()}
    assert [(got[i].licence, got[i].dice) for i in (1, 2, 3)] == [("MIT", 1.0), ("MIT", 1.0), (None, 0.0)]


def test_complete_licences_have_templates():
    names = {name for name, text in licences.TEMPLATES if "IN NO EVENT" in text.upper() or len(text) > 900}
    assert names >= {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0",
                     "MPL-2.0", "Unlicense", "CC0-1.0"}


def test_licence_words_cover_every_near_text():
    for _, text in licences.TEMPLATES:
        grams = licences.bigrams(text)
        chosen = set(licences.probes(grams, 0.8))
        free = [g for g in grams if not chosen & set(g.split())]
        assert 2 * len(free) / (len(free) + len(grams)) < 0.8


def test_fewer_words_than_needed_never_reach_the_threshold():
    grams = licences.bigrams("a b c d e a c")
    words = sorted({w for g in grams for w in g.split()})
    for mask in range(2 ** len(words)):
        had = {w for i, w in enumerate(words) if mask >> i & 1}
        held = sum(set(g.split()) <= had for g in grams)
        assert len(had) >= licences.words_needed(grams, 0.8) or 2 * held / (held + len(grams)) < 0.8


def test_fingerprints_add_up(docs):
    rows = [(1, "One. Two."), (2, "Two.\nOne."), (3, "One."), (4, "Two."), (5, None), (6, "")]
    marks = {r.doc_id: r.mark for r in fingerprints.fingerprints(docs(*rows), "text", "doc_id").collect()}
    assert marks[1] == marks[2] and marks[1] != marks[3] and marks[5] == marks[6]
    pair = docs((1, "")).select(F.array(*map(F.lit, marks[3])).alias("a"), F.array(*map(F.lit, marks[4])).alias("b"),
                                F.array(*map(F.lit, marks[1])).alias("ab"))
    got = pair.select(fingerprints.combine(F.col("a"), F.col("b")), fingerprints.combine(F.col("ab"), F.col("b"), -1)).first()
    assert got[0] == marks[1] and got[1] == marks[3]


def test_edited_texts(docs):
    rows = [(1, "abcde"), (4, None), (9, "xy"), (12, "Long text. " * 50)]
    got = {r.doc_id: r for r in fingerprints.edit_likeness(docs(*rows)).collect()}
    texts = ["abc", "", "xL", ("Long text. " * 50)[:275] + "abcde"]
    want = docs(*zip((1, 4, 9, 12), texts)).select("doc_id", F.sha2("text", 256).alias("sha")).collect()
    assert {i: r.edited_sha256 for i, r in got.items()} == {r.doc_id: r.sha for r in want}
    assert got[12].near_edited > 0.8 and got[4].near_edited == 1.0
