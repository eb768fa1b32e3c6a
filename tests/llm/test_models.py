"""Scores, neighbours, word pieces and page texts, on small inputs made up for these tests."""

import os
from math import log10
from time import process_time

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from clicktable.llm import quality
from clicktable.llm.exact_copies import drop_exact_copies
from clicktable.llm.language_model import Part, class_tree, model_scores
from clicktable.llm.main_text import Page, main_text
from clicktable.llm.mixing import mix
from clicktable.llm.neighbours import nearest
from clicktable.llm.word_pieces import Automaton, count_pieces, vocabulary
from clicktable.llm.words import word_numbers


def test_word_numbers_follow_words_alone():
    texts = ["One two", None, "", " two\tone\n", "x" * 3_000_000 + " one", "É one"]
    numbers, _, at = word_numbers(pa.array(texts))
    words = [w for t in texts for w in (t or "").replace("O", "o").split()]
    assert at.tolist() == [0, 2, 2, 2, 4, 6, 8]
    assert all((numbers[i] == numbers[j]) == (words[i] == words[j]) for i in range(8) for j in range(8))


def test_language_model(spark):
    texts = [(i, ("the cat sat on a mat " if i % 2 else "der hund lag auf dem sofa ") * (1 + i % 5)) for i in range(400)]
    rows = [*texts, (900, None), (901, ""), (902, "unseen " * 3), (None, "the cat")]
    found = {r.doc_id: r for r in model_scores(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 7 == 2).collect()}
    counts = {}
    for i, text in rows:
        if i is None or i % 7 != 2:
            for w in [*(text or "").split(), None]:
                counts[w] = counts.get(w, 0) + 1
    n, v = sum(counts.values()), len(counts)
    for i, text in rows:
        tokens = [*(text or "").split(), None]
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(tokens), sum(w in counts for w in tokens), n)
        assert abs(found[i].base_score - sum(log10((counts.get(w, 0) + 1) / (n + v + 1)) for w in tokens)) < 1e-6
    unseen = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in unseen) > 0.6 * sum(r.base_score for r in unseen)
    assert model_scores(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).count() == 0


def test_words_that_fix_the_next(spark):
    follows = np.random.default_rng(5).permutation(300)

    def text(i):
        words = [i % 300]
        for _ in range(40):
            words.append(follows[words[-1]])
        return " ".join(f"w{w}" for w in words)

    docs = spark.createDataFrame([(i, text(i)) for i in range(1500)], "doc_id long, text string")
    unseen = model_scores(docs, F.col("doc_id") % 7 == 2).filter("held_out").agg(F.sum("score"), F.sum("n_tokens")).first()
    assert unseen[0] / unseen[1] > -0.3


def test_probabilities_of_all_words_sum_to_one():
    draw = np.random.default_rng(6)
    tree = class_tree(draw.integers(1, 1000, 200).astype(float))
    token = lambda leaf: {"leaf": leaf, **{c: np.full(len(leaf), 9, np.uint32) for c in ("last", "before", "top")}}
    model, leaves = Part(tree), np.arange(200)
    before = np.exp(model.follow(token(leaves)))
    model.train(token(np.repeat(leaves[:3], 50)))
    after = np.exp(model.follow(token(leaves)))
    assert abs(before.sum() - 1) < 1e-5 and abs(after.sum() - 1) < 1e-5
    assert after[:3].sum() > 0.9 > before[:3].sum()


def test_slopes_of_one_weight_add_up():
    model, slots = Part(class_tree(np.ones(4))), np.array([9, 5, 9, 9], np.uint64)
    for slopes in ([1.0, 2.0, 3.0, -1.0], [0.5, 0.0, 0.5, 0.0]):
        model.update(slots, model.cells[slots], np.array(slopes, np.float32), 0.1)
    held = model.cells.view(np.float32).reshape(-1, 2)
    assert np.allclose(held[[5, 9]], [[0.1, 4], [0.1 + 0.1 / 10**0.5, 10]], atol=1e-5) and np.count_nonzero(held) == 4


def test_quality_of_held_out_texts(spark):
    good = lambda i: f"A plain sentence about number {i}, written with care. " * (1 + i % 7)
    bad = lambda i: f"BUY!! {i} $$$ NOW!! ### " * (1 + i % 7)
    rows = [(i, bad(i) if i % 5 == 0 else good(i), 0.0) for i in range(1000)]
    docs = spark.createDataFrame([*rows, (None, None, 0.0), (2000, "", 0.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 900, 3)] + [(1, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert min(scores[i] for i in range(1, 1000) if i % 5) > max(scores[i] for i in range(0, 1000, 5))
    assert len(scores) == 1002 and all(0 <= x <= 1 for x in scores.values())
    assert quality.keep_good(docs, labels.limit(0)).count() == 1002


def test_neighbours_against_all_products(spark):
    data = np.random.default_rng(3).standard_normal((3000, 16)) * np.linspace(0.5, 2, 3000)[:, None]
    data[100:140] = data[100]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest(frame, frame.filter("vec_id % 50 = 0"), k=10, block=1000, query_block=20).toPandas()
    hits = 0
    for i, own in found.sort_values("rank").groupby("query_id"):
        products = data @ data[i]
        products[i] = -np.inf
        assert np.allclose(own["score"], products[own["vec_id"]]) and own["rank"].tolist() == list(range(1, 11))
        hits += len(set(own["vec_id"]) & set(np.lexsort((np.arange(3000), -products))[:10]))
    assert hits >= 0.9 * 10 * 60 == 540
    assert nearest(frame.limit(0), frame.limit(0)).count() == 0


def greedy(word: str, pieces: set[bytes]) -> int:
    rest, count = (" " + word).encode(), 0
    while rest:
        first = count == 0
        n = next(n for n in range(len(rest), 0, -1) if rest[:n] in pieces and (rest[:1] == b" ") == first)
        rest, count = rest[n:], count + 1
    return count


def test_piece_counts_are_greedy(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        pieces = vocabulary(file.read())
    words = ["internationalisation", "a", "xqzzt", "Donaudampfschiff", "naïveté", "漢字", "...!!!", "unbelievably,"]
    rows = [(1, " ".join(words)), (2, None), (3, " \n ")]
    found = {r.doc_id: (r.n_words, r.n_pieces) for r in count_pieces(spark.createDataFrame(rows, "doc_id long, text string"), path).collect()}
    assert found == {1: (8, sum(greedy(w, set(pieces)) for w in words)), 2: (0, 0), 3: (0, 0)}
    small = Automaton([b" ", b" a", b" abcd", b"b", b"c", b"cde", b"e", b"d"])
    assert [small[w] for w in ("abcde", "abce", "a", "abcd", "x")] == [2, 4, 1, 1, 1]


ARTICLE = "<h1>Title &amp; more</h1><p>First <b>bold</b>part.<p>Second,&nbsp;with <a href='x'>a link</a>.<ul><li>one<li>two</ul>"
TEXT = "Title & more First boldpart. Second, with a link. one two"


def test_main_text(spark):
    page = lambda inner: f"""<!doctype html><html><head><title>No</title><style>p > a {{}}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
      <nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies</div><!-- <p>gone</p> --><script>var a = "<p>no</p>";</script>
      {inner}<aside><p>{'Aside text. ' * 40}</p></aside><section id="comments"><p>{'I disagree. ' * 60}</p></section><form><p>Write</p></form><footer>&copy; us</footer>"""
    rows = [
        (1, "https://a.example/1", page(f"<article>{ARTICLE}<div class='ad'>Buy</div></article>")),
        (2, "https://b.example/1", page(f"<div class='post-12'>{ARTICLE}<p>{'Long text. ' * 30}</p></div>")),
        # Alone, this page's longer teaser would win; its host's other pages show where articles are.
        (3, "https://b.example/2", page(f"<div class='post-7'>{ARTICLE}</div><div class='teaser'><p>{'Read on. ' * 20}</p></div>")),
        (4, "https://b.example/3", page(f"<div class='post-3'>{ARTICLE}<p>{'Long text. ' * 30}</p></div>")),
        (5, None, None), (6, "not a url", ""), (7, "https://a.example/2", "just text < here"), (7, "https://a.example/2", "just text < here"),
    ]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    more = TEXT + " " + ("Long text. " * 30).strip()
    assert found == {1: TEXT, 2: more, 3: TEXT, 4: more, 5: "", 6: "", 7: "just text < here"}


def test_broken_markup():
    assert Page("<article><p>first text<div>second text</article></p>c <!-- open").read(None) == "first text second text"
    assert Page("<p title='x>1</p><p>" + "word " * 9).read(None).endswith("word")


def test_sections_named_by_their_titles_are_kept():
    links = "<ul id='related'><li><a href='/1'>Another page</a><li><a href='/2'>One more</a></ul>"
    inner = (
        f"<p>{'Some text. ' * 30}</p><h2 id='discussion'>Discussion</h2><p>We <span class='notice'>noticed</span> it.</p>{links}"
        "<section id='social-impact'><h2 class='related'>Social impact</h2><p>None.</p></section><div id='related-work'><p>Much.</p></div>"
        "<p>Let <math><msup><mi>x</mi><mn>2</mn></msup><mo>=</mo><mn>4</mn></math> hold.</p><div id='comments'><p>I disagree.</p></div>"
    )
    text = "Some text. " * 30 + "Discussion We noticed it. Social impact None. Much. Let x2=4 hold."
    assert Page(f"<body><article>{inner}</article>").read(None) == text
    assert Page(f"<body><div id='sidebar'><p>{'Aside. ' * 90}</p></div><div class='post'>{inner}</div>").read(None) == text


def test_names_and_closed_tags_inside_articles():
    inner = "<p>One.<svg/></p><div class='related-work'><p>Two.</p></div><p class='notice-period'>Three.</p><div class='ad-box'>Buy</div><svg><text>x</text></svg><p>Four.</p>"
    assert Page(f"<article>{inner}</article>").read(None) == "One. Two. Three. Four."
    assert Page(f"<div class='has-sidebar'><div class='post'>{inner}</div><div class='sidebar-right'>{'Aside. ' * 90}</div></div>").read(None) == "One. Two. Three. Four."


def test_deeply_nested_tags():
    start = process_time()
    assert Page("<article>" + "<font>a" * 50_000 + "<p>b</i>" * 1000).read(None) == "a" * 50_000 + " b" * 1000
    assert process_time() - start < 10


def test_repeated_ids_are_one_neighbour(spark):
    rows = [(i, [1.0, float(i)]) for i in range(10)] * 2
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), spark.createDataFrame(rows[:1] * 2, "vec_id long, embedding array<double>"), k=20)
    assert sorted(r.vec_id for r in found.collect()) == list(range(1, 10))


def test_columns_of_any_name_are_kept(spark):
    columns = "doc_id long, text string, source string, _id string, _source string, _quality string, _text string, _row string, _key string"
    rows = [(i, f"text {i} with words", "web", *(f"{c}{i}" for c in "abcdef")) for i in range(20)]
    docs = spark.createDataFrame(rows, columns)
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int")
    assert sorted(map(tuple, drop_exact_copies(docs).collect())) == rows
    assert sorted(map(tuple, quality.keep_good(docs, labels, least=0.0).collect())) == rows
    assert set(map(tuple, mix(docs, share=1.0).collect())) <= set(rows)
    assert mix(docs).columns == docs.columns
