"""The pages are made up for the tests."""

from ledgersync.llm.main_text import extract_main_text, parse

PAGE = """<html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
<div class="top-nav"><a href=/>Home</a></div><div id=cookie-notice>We use cookies</div>
<div class="wrap"><div class="left">Always the same line</div>
<div class="text"><h2>Head {0}</h2><p>First&nbsp;&amp; <b>bold</b>{0}<br>line<p>Second {0} {1}</div></div>
<form>Your mail<input></form><div class="comments"><p>Nice {0}</p></div><footer>&copy; {0}</footer></body></html>"""


def test_template_of_a_host_without_named_articles(spark):
    rows = [(i, f"https://Host.example/{i}", PAGE.format(i, "long text " * 20), "x") for i in range(12)]
    rows += [(50, None, None, "x"), (51, "nothing", "", "x"), (52, "http://a.example", "<article><header>H</header>A <i>b</i><aside>no</aside></article>tail", "x"), (53, None, "just text", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages).collect()}
    for i in range(12):
        text = f"Head {i}\nFirst & bold{i} line\nSecond {i} " + ("long text " * 20).strip()
        assert got[i] == (text, len(text))
    assert got[50] == got[51] == ("", 0) and got[52][0] == "H\nA b" and got[53][0] == "just text"
    assert extract_main_text(pages.limit(0)).count() == 0


def test_class_words_do_not_empty_a_page():
    article = "<article class='share-me'><p>" + "the article " * 30 + "</article>"
    for page in (
        f"<body class='has-sidebar'>{article}<div class=sidebar>Links</div></body>",
        f"<body><div class='page with-sidebar'><p>{'plain text ' * 30}</p><div class=sidebar>Links</div></div><p>Imprint</body>",
    ):
        assert [b.around for b in parse(page)[0]][:2] == [False, True]
    sidebar = f"<body><div><p>{'short article ' * 5}</div><div class=sidebar><p>{'link ' * 30}</div></body>"
    assert [b.around for b in parse(sidebar)[0]] == [False, True]
    comments = f"<body><div><p>{'short article ' * 5}</div><div class=comments><p>{'long answer ' * 20}</div></body>"
    assert [b.around for b in parse(comments)[0]] == [False, True]


def test_copies_of_one_page_keep_their_text(spark):
    page = "<body><div class=text><p>The same article on every copy.</div></body>"
    pages = spark.createDataFrame([(i, f"http://copies.example/{i}", page) for i in range(8)], "page_id long, url string, html string")
    assert {r.text for r in extract_main_text(pages).collect()} == {"The same article on every copy."}


def test_elements_left_open_hide_no_text(spark):
    article = "<article><p>First part.<p>Second part.</article>"
    tops = ["<svg class='i'/>", "<button>", "<button>Menu<div>", "<svg>", "<select><option>one", "<noscript>", "<button>A</button><svg><text>x</text></svg>",
            "<div>" * 50_000, "</section>" * 2000 + "<div>" * 2000 + "</section>" * 2000]
    rows = [(i, f"http://h{i}.example/", f"<body>{top}{article}</body>") for i, top in enumerate(tops)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == dict.fromkeys(range(len(tops)), "First part.\nSecond part.")


def test_headings_that_all_articles_share_stay(spark):
    page = "<body><div class=bar>Same bar</div><div class=text><h1>Title {0}</h1><h2>Summary</h2><p>{1} {0}<h2>Details</h2><p>More {0}<p>Read on</div></body>"
    rows = [(i, f"http://host.example/{i}", page.format(i, "words " * 20)) for i in range(12)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    for r in got:
        assert r.text.split("\n") == [f"Title {r.page_id}", "Summary", f"{'words ' * 20} {r.page_id}".replace("  ", " "), "Details", f"More {r.page_id}"]
