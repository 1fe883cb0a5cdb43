"""Suffix arrays, Elias-Fano codes, word tokens and the automaton against brute force on small random input."""

import os
import random
import re
import time
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import html_text, pii
from strata.llm.decontaminate import PassageIndex
from strata.llm.elias_fano import EliasFano, encode
from strata.llm.quality import fit_additive_model
from strata.llm.suffix_array import maximal_repeats


def covered(strings, window):
    """The bytes of each string that a repeated string of ``window`` bytes covers."""
    places = defaultdict(list)
    for k, s in enumerate(strings):
        for i in range(len(s) - window + 1):
            places[s[i : i + window]].append((k, i))
    out = [set() for _ in strings]
    for found in places.values():
        if len(found) > 1:
            for k, i in found:
                out[k] |= set(range(i, i + window))
    return out


def test_maximal_repeats_cover_every_repeated_string():
    rng = random.Random(5)
    for _ in range(500):
        window, alphabet = rng.randint(2, 9), rng.choice(["ab", "abc", "a\x00"])
        strings = ["".join(rng.choices(alphabet, k=rng.randint(1, 40))).encode() for _ in range(rng.randint(1, 5))]
        data = np.frombuffer(b"".join(strings), np.uint8)
        starts = np.cumsum([0, *map(len, strings[:-1])])
        out = [set() for _ in strings]
        for length, positions in maximal_repeats(data, starts, window):
            assert len({data[p : p + length].tobytes() for p in positions}) == 1
            for p in positions.tolist():
                k = int(np.searchsorted(starts, p, "right")) - 1
                out[k] |= set(range(p - int(starts[k]), p - int(starts[k]) + length))
        assert out == covered(strings, window)


@pytest.mark.parametrize("n", [0, 1, 2, 50, 3000])
@pytest.mark.parametrize("top", [0, 5, 10**6])
def test_elias_fano_round_trip(n, top):
    values = np.sort(np.random.default_rng(n).integers(0, top + 1, n))
    code = EliasFano(encode(values))
    assert code.all().tolist() == values.tolist()
    assert [code.select(i) for i in range(0, n, 97)] == values[::97].tolist()


def test_word_tokens_equal_those_of_whole_texts():
    tokenizers = pytest.importorskip("tokenizers")
    from strata.llm.token_files import WordTokens

    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words = WordTokens(whole, limit=500)
    parts = ["a", "B", "it's", "don't.", "!!", "é", "́", " ", " ", "\n", "\x1c", "12", "3.5", "<|endoftext|>", "<|",
             "Σ", "'", "日本", "=", "̸", "x" * 70, "'re", "K"]
    rng = random.Random(1)
    for _ in range(400):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(4)]
        ids, ends = words.encode(pa.array(texts))
        for text, a, b in zip(texts, [0, *ends], ends):
            assert ids[a:b].tolist() == whole.encode(text, add_special_tokens=False).ids


def test_passage_index_finds_every_window():
    rng = random.Random(3)
    for _ in range(200):
        vocabulary = ["a", "B", "b", "é", "c!"][: rng.randint(2, 5)]
        items = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 9))) for _ in range(4)]
        docs = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 14))) for _ in range(5)]
        words = [t.lower().replace("!", "").split() for t in items + docs]
        windows = defaultdict(set)
        for i, w in enumerate(words[:4]):
            size = min(4, len(w))
            for a in range(len(w) - size + 1 if w else 0):
                windows[tuple(w[a : a + size])].add(str(i))
        _, ranges, found = PassageIndex([str(i) for i in range(4)], pa.array(items), 4).search(pa.array(docs))
        for w, own, names in zip(words[4:], ranges, found):
            hit, want = set(), set()
            for window, which in windows.items():
                for a in range(len(w) - len(window) + 1):
                    if tuple(w[a : a + len(window)]) == window:
                        hit |= set(range(a, a + len(window)))
                        want |= which
            assert {i for a, b in own for i in range(a, b)} == hit
            assert set(names) == want


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3), np.float32)
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit_additive_model(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert np.allclose(fit_additive_model(x[:5], np.ones(5)).score(x), 6 / 7)


def test_personal_data_kinds():
    # Made-up addresses and numbers from ranges reserved for examples.
    text = "Mail a.b@example.org or call +1 (555) 010-2222; card 4242 4242 4242 4242, host 192.0.2.7, 300.1.1.1"
    assert [(k, text[a:b]) for a, b, k, _ in pii.find_personal_data(text)] == [
        ("email", "a.b@example.org"), ("phone", "+1 (555) 010-2222"), ("card", "4242 4242 4242 4242"), ("ip", "192.0.2.7")]
    assert [k for _, _, k, _ in pii.find_personal_data("IBAN DE89 3704 0044 0532 0130 00 IN")] == ["iban"]
    assert pii.find_personal_data("4242 4242 4242 4241 a@b @c.d " + "9" * 5000) == []


@pytest.mark.parametrize(("text", "kinds"), [
    # made-up numbers and keys
    ("Transfer to account DE89 3704 0044 0532 0130 00", ["iban"]),
    ("Example sample order version DE89 3704 0044 0532 0130 00", []),
    ("her SSN is 123-45-6789 today", ["national_id"]),
    ("part 123-45-6789 of the series", []),
    ("the secret key: aK3x9_Qw7LmN2pRt5v", ["access_key"]),
    ("see chapter aK3x9_Qw7LmN2pRt5v there", []),
])
def test_words_nearby_decide_what_is_personal(text, kinds):
    assert [k for _, _, k, _ in pii.find_personal_data(text)] == kinds


def plain_spans(text):
    """The base kinds by their patterns alone, leftmost and without overlaps within a kind."""
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    tests = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(d := re.sub("[ -]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    found = [(m.start(), list(tests).index(k), m.end(), k) for k, (p, ok) in tests.items() for m in re.finditer(p, text) if ok(m[0])]
    return [(a, b, k) for a, _, b, k in sorted(found)]


def test_base_kinds_equal_their_patterns():
    rng = random.Random(8)
    parts = ["4242 4242 4242 4242", "10.0.0.255", "1.2.3.4.5", "300.1.1.1", "+1 (555) 010-0199", "a.b@c-d.example", "@", "+", "x@y", ".", "-", " ",
             "12", "7", "é", "+49.30.123456", "0" * 12, "(", ")", "@a.b.c@d.e"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        found = [(a, b, k) for a, b, k, _ in pii.find_personal_data(text) if k in pii.BASE_KINDS]
        assert found == plain_spans(text), text


def test_main_text_leaves_out_the_chrome():
    page = """<body><header><h1>Site</h1></header><div class="cookie-notice">A notice as long as any paragraph of the text.</div>
    <div id=content><h2>Title</h2><p>A first paragraph that is long &amp; has a <a href=x>link</a><br>in it.<p>Short.
    <div class="ad">Buy</div><ul><li>One<li>Two</ul><p>The last paragraph is again a long one with many words.</p>
    <section id="comments"><p>What a reader has to say, which can be rather long too.</p></section></div>
    <div class=sidebar>more</div><script>if (a < b) {}</script><footer>f</footer>"""
    assert html_text.main_text(page).split("\n\n") == [
        "Title", "A first paragraph that is long & has a link in it.", "Short.", "One", "Two",
        "The last paragraph is again a long one with many words."]
    assert html_text.main_text("") == html_text.main_text("<nav>x</nav>") == ""
    assert html_text.main_text("only text") == "only text"


LONG = "A paragraph of running text with so many words that it can only belong to the article of the page."


@pytest.mark.parametrize("around", ["article", "main", "div"])
@pytest.mark.parametrize("block", ["section", "blockquote", "ul", "table"])
def test_main_text_keeps_every_block_of_the_article(around, block):
    cell = {"ul": "li", "table": "td"}.get(block, "div")
    inner = "".join(f"<{cell}><p>{LONG} {i}</p></{cell}>" for i in range(6))
    page = f"""<body><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul>
    <{around}><h1>Title</h1><p>Lead.</p><{block}>{inner}</{block}><section><h2>More</h2><p>{LONG}</p><p>End.</p></section></{around}>
    <footer>f</footer>"""
    assert html_text.main_text(page).split("\n\n") == [
        "Title", "Lead.", *[f"{LONG} {i}" for i in range(6)], "More", LONG, "End."]


def test_main_text_keeps_titles_beside_the_running_text():
    page = f"<body><div><a href=/a>Home</a></div><div><h1>Title</h1><p>Lead.</p><div><p>{LONG}</p><p>{LONG}</p></div><p>End.</p></div>"
    assert html_text.main_text(page).split("\n\n") == ["Title", "Lead.", LONG, LONG, "End."]


@pytest.mark.parametrize("article", ["article", "main", "div"])
@pytest.mark.parametrize("wrapper", ['div class="content with-sidebar"', 'form id="aspnetForm"', "form", 'div class="widget"'])
def test_main_text_of_pages_inside_a_wrapper(wrapper, article):
    page = f"""<body><{wrapper}><nav><a href=/a>Home</a></nav><div class="cookie-notice">A notice.</div>
    <{article}><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></{article}><div class="sidebar"><p>More to read.</p></div>
    </{wrapper.split()[0]}><footer>f</footer>"""
    assert html_text.main_text(page).split("\n\n") == ["Title", LONG, LONG]


def test_main_text_keeps_sections_named_with_a_word_of_chrome():
    page = f"""<article><h1>Title</h1><p>{LONG}</p><h2 id="social-history">Social history</h2><p>{LONG}</p>
    <section id="related-work"><h2 id="comments">Comments</h2><p>{LONG}</p></section>
    <div class="share-buttons">Share</div><div class="ad">Buy</div></article>
    <div id="comments"><article><p>{LONG * 9}</p></article></div>"""
    assert html_text.main_text(page).split("\n\n") == ["Title", LONG, "Social history", LONG, "Comments", LONG]


@pytest.mark.parametrize("begin", ["<body>", "<body class=x>", "", "Text. "])
def test_main_text_of_pages_without_the_end_of_the_head(begin):
    page = f"<html><head><meta charset=utf-8><title>T</title><script>var a;</script>\n{begin}<h1>Title</h1><p>{LONG}</p></html>"
    assert html_text.main_text(page).split("\n\n") == [*begin.split("<")[0].split(), "Title", LONG]


@pytest.mark.parametrize("wrap", ["<div>{}</div>", "{}"])
def test_main_text_leaves_out_headers_and_footers_without_a_mark(wrap):
    text = wrap.format(f"<h1>Title</h1><p>Lead.</p><p>{LONG}</p><p>{LONG}</p><p>End.</p>")
    page = f"""<body><div>My site</div><div><a href=/a>Home</a> <a href=/b>News</a></div>{text}
    <div>Made by hand</div><p>Copyright 2020 A Firm. All rights reserved.</p></body>"""
    assert html_text.main_text(page).split("\n\n") == ["Title", "Lead.", LONG, LONG, "End."]


@pytest.mark.parametrize("tag", ["<div>", "<nav>", "<p><b>", "<li><span>", "<h1><i>", "</div>", "<div class=menu>", "<div></span>", "<form>"])
def test_pages_of_unclosed_tags_take_no_more_than_their_length(tag):
    text = f"<p>{LONG}</p>" + f"{tag}word " * 100_000
    start = time.perf_counter()
    html_text.main_text(text)
    assert time.perf_counter() - start < 20
