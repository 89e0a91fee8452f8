"""Pages made up for the test, with the text that a reader would take from them."""

import html
import random
import re
import time
from collections import Counter

import pytest

from regledger.llm.page_text import extract_text, page_texts, read_page


def text(page):
    return "\n".join(read_page(page)[0])


def test_parts_beside_the_article_go():
    page = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="no-sidebar"><header>Site</header>
      <div id="cookie-notice">We use cookies</div><nav><ul><li>Home</ul></nav><div class="ad">Buy</div>
      <article class="post"><header><h1>Title &amp; more</h1></header><p>One <b>bold</b>\n word&nbsp;here<p>Two<br>lines &lt;b&gt; &copy 5 > 3
      <ul><li>a<li>b</ul><form>Name</form><script>if (a < b) "</p>"</script><div class='reader comments'>First!</div><table><tr><td>x<td>y</table></article>
      <aside>More</aside><section class="comments"><article class="comment">Nice</article></section><footer>End</footer>"""
    assert text(page) == "Title & more\nOne bold word here\nTwo\nlines <b> © 5 > 3\na\nb\nx\ny"


def test_layout_names_empty_no_page():
    article = "<article><p>The story</p></article>"
    for names in ("class='page has-sidebar'", "class='with-header'", "id='search-page'"):
        assert text(f"<div {names}>{article}<div class='sidebar'>More</div></div>") == "The story"
        assert text(f"<div {names}><p>A long story without an article</p><div class='menu'>Home</div></div>") == "A long story without an article"
        assert text(f"<main><div {names}><p>A long story</p><div class='share'>Share</div></div></main>") == "A long story"


def test_odd_pages():
    for page in ("", "<", "<p", "<!-- open", "<script>never closed", "</p></div>", "<nav>only</nav>", "<!---->"):
        assert text(page) in ("", "<")
    assert text("plain & simple <i>text</i>") == "plain & simple text"
    assert text("<div>" * 3000 + "deep") == "deep"
    assert text("<main><p>cut off in a w") == "cut off in a w"


def test_what_a_host_repeats_is_removed(spark):
    def page(i):
        return f"<body><div class='top'><div>Acme</div><div>Best site</div></div><div class='text'><p>Story {i}</p><p>The end.</p></div><div>Call us</div></body>"

    rows = [(i, f"https://a.example.com/{i}", page(i), i) for i in range(8)] + [(8, "https://b.example.com/", page(8), 8), (9, None, None, 9), (9, None, None, 9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host long")
    got = sorted((r.page_id, r.text) for r in extract_text(pages).collect())
    assert got[3] == (3, "Story 3")
    assert got[8] == (8, "Acme\nBest site\nStory 8\nThe end.\nCall us") and got[9:] == [(9, ""), (9, "")]
    assert extract_text(pages.limit(0)).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    page = lambda x: f"<body><div class='top'>Acme</div><div class='text'><p>Story {x}</p><p>The end of {x}.</p></div></body>"
    rows = [(i, f"https://a.example.com/{i}", page(min(i, 10))) for i in range(30)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {min(i, 10)}\nThe end of {min(i, 10)}." for i in range(30)}


def test_a_part_of_a_large_host_has_its_own_template(spark):
    page = lambda i: f"<body><div class='text'><p>Story {i}</p></div>{'<div>News of the section</div>' if i % 8 == 0 else ''}{'<p>Thanks.</p>' if i % 100 == 1 else ''}</body>"
    pages = spark.createDataFrame([(i, f"https://a.example.com/{i}", page(i)) for i in range(800)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert got == {i: f"Story {i}" + "\nThanks." * (i % 100 == 1) for i in range(800)}


def test_stored_pages(spark, sf001, odd):
    for folder in (sf001, odd):
        want = {}
        for r in spark.read.parquet(f"{folder}/pages.parquet").collect():
            inner = re.search("(?s)<article>(.*?)(</article>|$)", r.html or "")
            parts = re.split("</?(?:p|h1|br)>", re.sub("</?b>", "", inner[1])) if inner else []
            blocks = [" ".join(html.unescape(x).split()) for x in parts]
            want[r.page_id] = "\n".join(x for x in blocks if x)
        got = page_texts(spark, folder).collect()
        assert {r.page_id: r.text for r in got} == want and all(r.n_chars == len(r.text) for r in got)


def test_comments_go_however_long_they_are():
    long = "<p>" + "What a reader thinks of it. " * 50 + "</p>"  # made up for the test
    body = f"<h1>Title</h1><p>Short news.</p><div class='comments'>{long}<article class='comment'>{long}</article></div>"
    for page in (f"<article>{body}</article>", f"<body>{body}</body>", f"<div class='page has-sidebar'>{body}</div>", f"<div id='respond'><h1>Say</h1>{long}</div><main>{body}</main>"):
        assert read_page(page)[0] == ["Title", "Short news."], page


def test_quotes_without_a_partner():
    assert read_page("""<p>one <img alt="5" tall"> two</p><p title=it's>three</p><p>4 "quoted" words</p>""")[0] == ["one two", "three", '4 "quoted" words']


@pytest.mark.parametrize("page", ["<div>x" * 20_000, "<b" * 20_000 + '"', "<b>" * 20_000 + "</i>" * 20_000, "<div class='nav'>x" * 20_000])
def test_broken_pages_take_linear_time(page):
    start = time.process_time()
    read_page(page)
    assert time.process_time() - start < 5


def test_template_equals_a_count_of_whole_subtrees(spark):
    """Every page is a list of sections; those on enough different pages of the host go."""
    rng = random.Random(3)
    pages = [[rng.choice("abcdefghijkl") * 3 if rng.random() < 0.6 else f"own {i} {j}" for j in range(5)] for i in range(60)]
    pages += [pages[0]] * 20
    html = lambda sections: "".join(f"<section><p>{x}</p><p>and {x}</p></section>" for x in sections)
    rows = [(i, f"http://host{i % 3}.example/{i}", html(p)) for i, p in enumerate(pages)]
    want = {}
    for host in range(3):
        different = {tuple(p) for i, p in enumerate(pages) if i % 3 == host}
        n = Counter(x for p in different for x in set(p))
        for i, p in enumerate(pages):
            if i % 3 == host:
                want[i] = "\n".join(f"{x}\nand {x}" for x in p if n[x] < 5 or n[x] ** 2 < len(different))
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == want and any(len(t) < len("\n".join(pages[i])) for i, t in want.items())
