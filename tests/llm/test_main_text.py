"""Main text of made-up pages."""

import time

from tidemark.llm import main_text

PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/">Home {0}</a></ul></nav><div class="ad">Buy {0}</div>
<{1}><h1>Title&nbsp;{0} &amp; more</h1><p>First <b>bold</b>text<br>line {0}<p>Second &#233; &lt;p&gt;
<form><p>Your mail</form><div id="comments"><p>Reader {0}</div></{1}><aside>See also {0}</aside><footer>&copy; {0}</footer></body>"""


def expected(n):
    return f"Title {n} & more\nFirst boldtext line {n}\nSecond é <p>"


def test_articles_of_two_templates(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(i, "article")) for i in range(5)]
    rows += [(10 + i, f"https://B.example:80/{i}", PAGE.format(i, 'div class="text"').replace('</div class="text">', "</div>")) for i in range(5)]
    rows += [(20, None, None), (21, "not a url", ""), (22, "http://a.example/x", "<p>no template"), (1, "http://a.example/1", PAGE.format(1, "article")),
             (23, "http://a.example/y", PAGE.format("w " * 50_000, "article"))]
    out = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(out) == len(rows)
    texts = {r.page_id: r.text for r in out}
    assert all(r.n_chars == len(r.text) for r in out)
    for i in range(5):
        assert texts[i] == texts[10 + i] == expected(i)
    assert texts[20] == texts[21] == "" and texts[22] == "no template" and len(texts[23]) > 200_000


def articles(pages):
    wrapper = main_text.infer_wrapper(pages)
    excused = main_text.excused_elements(wrapper)
    return [main_text.read_article(page, main_text.article_path(wrapper, excused), excused) for page in pages]


def test_names_of_the_whole_page_do_not_hide_it():
    text = "<h1>Title {0}</h1><p>Text {0} of the article<div class='comments'><p>{0} " + "reader " * 50 + "</div>"
    for page in ("<body class='has-sidebar'><article class='post comments-open'>" + text + "</article></body>",
                 "<body><div class='page with-menu'><div class='ad'>Buy {0}</div><div class='text'>" + text + "</div></div></body>",
                 "<body class='search'><main id='widget'>" + text + "</main></body>"):
        assert articles([page.format(i) for i in range(4)]) == [f"Title {i}\nText {i} of the article" for i in range(4)]


def test_articles_in_several_elements_are_whole():
    page = ("<body><nav>Home {0}</nav><div class='page'><h1>Title {0}</h1><div class='text'><p>" + "long {0} " * 40
            + "</div><div class='more'><p>Second section {0}</div></div><footer>{0}</footer></body>")
    assert articles([page.format(i) for i in range(4)]) == [
        f"Title {i}\n{' '.join([f'long {i}'] * 40)}\nSecond section {i}" for i in range(4)]


def test_adverts_inside_articles_are_left_out(spark):
    # Made-up pages: an advert in the line, and one in an element that no list names.
    page = ("<article><h1>Title {0}</h1><p>One <span class='ad'>Buy <b>this</b></span>line {0}</p><div class='xbox'>Buy our boats</div>"
            "<p>Last {0}<span class='promo'>unclosed</p><p>end {0}</p></article>")
    rows = [(i, f"http://boats.example/{i}", page.format(i)) for i in range(9)]
    out = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in out} == {i: f"Title {i}\nOne line {i}\nLast {i}\nend {i}" for i in range(9)}


def test_broken_tags_take_linear_time():
    start = time.monotonic()
    for broken in ("<a ", "<a href='", '<p class="x', "<!x ", "</"):
        main_text.text_blocks(broken * (1_000_000 // len(broken)))
    assert time.monotonic() - start < 10


def test_wrapper_groups():
    one = "<div><h1>A</h1><p>x</p><p>y</p><h2>s</h2><p>z</p><i>same</i></div><hr>end"
    two = "<div><h1>B</h1><p>x</p></div><hr>end"
    wrapper = main_text.infer_wrapper([one, two])
    assert [(g.paths, g.repeated, g.optional) for g in wrapper] == [
        (("div/h1",), False, False), (("div/p",), True, False), (("div/h2",), False, True), (("div/p",), False, True),
        (("div",), False, True), (("",), False, False)]
    assert wrapper[0].text is None and wrapper[-1].text == "end"


def test_empty_table(spark):
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
