"""Encoding, licences, toxicity, main texts, the source mix and URL verdicts."""

import os
import random

from corpora import documents, words
from tokenizers import Tokenizer

from barwise.llm import url_filter
from barwise.llm.byte_pairs import TOKENIZER_FILE, encoded
from barwise.llm.license_notices import find_notices, find_phrases, license_notices, words_of
from barwise.llm.main_text import main_text
from barwise.llm.source_mix import mixed
from barwise.llm.toxicity import PIECES, WindowComparison, scored, train, without_toxic


def test_ids_equal_the_tokenizer_library(spark):
    rng = random.Random(2)
    alphabet = "aaabcdeTth  \n\t'sé中😀12!-.́"
    texts = [None, "", "<|endoftext|> a<|endoftext|>", "it's  we'll\n\n x ", "ab" * 500] + [
        "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    for r in encoded(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert bytes(r.ids) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert r.decoded == (texts[r.doc_id] or "") and r.set_id == "x"


def test_licences_exact_and_with_errors(spark):
    texts = [None, "", "Released under\nthe MIT-License. Under the mit license", "Apache Licence, Version 2.0",
             "the gnu genral public license", "under the permit license", "xcc by nc", "CC BY-NC 4.0"]
    got = {r.doc_id: r for r in license_notices(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()}
    assert [got[i].labels for i in range(8)] == ["", "", "mit", "apache-2", "gpl", "", "", "cc-by-nc"]
    assert (got[2].n_base, got[2].first_word, got[2].last_word, got[2].n_words) == (2, 1, 5, 9)
    assert got[3].n_base == 0 and got[3].first_word is None and 0.8 < got[3].score < 1 and got[7].score == 1
    assert license_notices(documents(spark, [])).count() == 0


def test_words_that_tell_licences_apart_hold_no_errors():
    labels = {
        "under the MPL license": [], "Apache License, Version 1.1": [], "apache license version 22": [],
        "Creative Commons Attribution-NonCommercial": ["cc-by-nc"], "Creative Commons Atribution 4.0": ["cc-by"],
        "GNU Leser General Public License": ["lgpl"], "under the MIT licence": ["mit"],
        "GNU General Public License GNU General Public License": ["gpl", "gpl"]}
    for text, want in labels.items():
        assert [n.label for n in find_notices(" ".join(words_of(text)))] == want, text


def test_licence_places_in_a_long_text():
    joined = " ".join(["under the mit license gnu genral public license"] * 20_000)
    places = [word for _, word in find_phrases(joined)]
    assert places == list(range(0, 160_000, 8)) and len(find_notices(joined)) == 40_000


def test_toxic_words_are_learned_from_labels(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        text = words(rng, 80)
        if i % 3 == 0:  # made-up insults
            for bad in rng.sample(["grumfuzzle", "snarkwort", "blightnose", "mudgulper"], 2):
                text.insert(rng.randrange(80), bad)
        rows.append((i, " ".join(text), "a"))
        labels.append((i, int(i % 3 == 0)))
    rows += [(1000, None, "a"), (1001, "", "a"), (None, "snarkwort mudgulper", "a")]
    for doc_id, every in ((1002, 4000), (1003, 40)):  # long texts: a few chance hits, and as many as toxic texts have
        text = words(rng, 20000)
        text[::every] = ["snarkwort"] * len(text[::every])
        rows.append((doc_id, " ".join(text), "a"))
    docs = documents(spark, rows)
    model = train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    score = {r.doc_id: r.score for r in scored(docs, model).collect()}
    right = sum((score[i] >= 0.7) == bool(toxic) for i, toxic in labels)
    assert right >= 0.97 * len(labels) and score[1000] == score[1001] < 0.5
    assert score[1002] < 0.1 and score[1003] > 0.9
    assert b"   snarkwor" in model.toxic and len(model.ordinary) > 100
    assert without_toxic(docs, model).columns == docs.columns
    assert train(docs, spark.createDataFrame([], "doc_id long, toxic int")) is None
    assert {r.score for r in scored(docs, None).collect()} == {0.0}


def test_every_piece_of_a_dictionary_is_found():
    rng = random.Random(8)
    pieces = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.choice([4, 5, 6, 8]))) for _ in range(PIECES)]
    windows = WindowComparison(b"".join(b"   " + p.encode() for p in pieces), b"   ")
    assert sum(map(windows.is_hit, pieces)) >= 0.99 * PIECES
    resembling = WindowComparison(b"   grumfuzz", b"   grumfu")  # made-up words
    assert resembling.is_hit("grumfuzzle") and not resembling.is_hit("grumfuse")


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a>Home</a></nav>
      <div class="cookie-notice">We use cookies, many of them, and more.</div><article><h1>A  title</h1>
      <p>First &amp; long paragraph,\n with marks. And more text, of course.<p>Short.</p><form><input>Name</form>
      <section id="comments"><p>Nice article, really. I liked it, a lot.</p></section></article>
      <footer>&copy; someone, somewhere. All rights, reserved.</footer></body></html>"""
    assert main_text(page) == "A title\n\nFirst & long paragraph, with marks. And more text, of course.\n\nShort."
    assert main_text("") == main_text("<nav>x</nav>") == "" and main_text("just text") == "just text"


def test_main_text_keeps_title_lead_and_end_beside_the_body():
    body = "".join(f"<p>Paragraph {i} of the body, which is long. It has several sentences, and marks.</p>" for i in range(30))
    parts = f"<h1>Title</h1><p>Lead</p><div>{body}</div><section><p>The end.</p></section>"
    for page in (f"<article>{parts}</article>", f"<main><h1>Title</h1><p>Lead</p><article>{body}</article>The end.</main>",
                 f"<div><div>{parts}</div></div><div>Elsewhere</div>"):
        blocks = main_text(f"<body><nav>Home</nav>{page}<footer>Us</footer></body>").split("\n\n")
        assert blocks[:2] == ["Title", "Lead"] and blocks[-1] == "The end." and len(blocks) == 33


def test_main_text_of_pages_whose_frame_is_marked():
    text = "<h1>Title</h1>" + "<p>A <b>paragraph</b> of the article, which is long. It has sentences, and marks.</p>" * 9
    comments = "<div class='comments'>" + "<p>Nice article, really. I liked it, a lot.</p>" * 30 + "</div>"
    want = main_text(f"<body><article>{text}</article></body>")
    assert want.count("paragraph") == 9
    for page in (f"<body class='has-sidebar'><main class='with-nav'>{text}</main>",
                 f"<html class='cookie'><article class='post comments-open'>{text}{comments}</article>",
                 f"<div class='layout with-sidebar'><div class='no-ads'>{text}{comments}</div><div class='sidebar'>x</div></div>"):
        assert main_text(page) == want
    assert main_text("<nav>x</nav><div class='menu'><span class='ad'>Buy</span></div><p>Some text.</p>") == "Some text."


def test_main_text_inside_a_form_around_the_page():
    text = "<h1>Title</h1>" + "<p>A paragraph of the article, which is long. It has sentences, and marks.</p>" * 5
    form = "<form><label>Your name</label><input><button>Send</button></form>"
    want = main_text(f"<body>{text}</body>")
    assert want.count("paragraph") == 5
    assert main_text(f"<body><form action='/x'><nav>Home</nav><div>{text}</div></form></body>") == want
    assert main_text(f"<body><div>{text}{form}</div></body>") == want and main_text(form) == ""


def test_main_text_with_odd_quotes_and_unclosed_elements():
    assert main_text("<p data-x=it's>Some text.</p><p title='a > b'>More.</p><p x=\"y\"\">End.") == "Some text.\n\nMore.\n\nEnd."
    text = "<p>A paragraph of the article, which is long.</p>"
    for opened in ("<div>", "<div class='menu'>", "<b>"):
        assert main_text(opened * 100_000 + text + "</nav></i></span>" * 100_000) == "A paragraph of the article, which is long."


def test_mix_reaches_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(words(rng, rng.randint(0, 40))), s) for i, s in enumerate([None, "a", "b", "b", "b", "c"] * 150)]
    docs = documents(spark, rows + [(9000, None, "d"), (9001, "  ", "d")])
    first, again = (sorted(map(str, mixed(d).collect())) for d in (docs, docs.repartition(7)))
    assert first == again
    found = mixed(docs).collect()
    total, of = sum(r["size"] for r in found), {}
    for r in found:
        of.setdefault(r.source, [r.target, r.source_size, 0])[2] += r["size"] * r.copies
    assert abs(sum(t for t, _, _ in of.values()) - 1.5 * total) < 1e-6 * total
    assert all(abs(taken - target) <= 20 and target <= 2 * size for target, size, taken in of.values())
    # Weights 5, 2, 1, 5 and 2 for a, b, c, d and null: a and null fill up, b and c share the rest 2 to 1 or fill up.
    assert of["a"][0] == 2 * of["a"][1] and of["d"][0] == 0 and of[None][0] >= of["c"][0]


def test_url_parts_and_rules(spark):
    urls = ["https://WWW.Example.com/en/1?x=/fr/", "http://a.example.com/en/", "http://b.net/fr/2#x", "http://c.net/de/",
            "http://example.com", None, "no scheme/en/", "http://notexample.com/en/"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls * 5)], "page_id long, url string, html string")
    got = {r.page_id: r for r in url_filter.judged(pages).collect()}
    assert len(got) == 40
    assert [got[i].rule for i in range(8)] == [
        "www.example.com/en/", "example.com/en/", "net/fr/", None, None, None, None, "com/"]
    assert (got[0].host, got[0].path, got[4].path, got[5].host, got[6].path) == ("www.example.com", "/en/1", "", "", "")
    assert [got[i].verdict for i in (0, 1, 2, 7)] == ["allow", "block", "block", "allow"]
    assert {r.verdict for r in got.values()} <= {"allow", "block"}
