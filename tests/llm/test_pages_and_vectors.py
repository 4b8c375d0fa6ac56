"""Main text of pages, archives and vector search, on small made-up rows."""

import hashlib
import random

from aerolens.llm import html_text, vector_search, warc


def test_main_text_of_odd_markup():
    page = (
        '<!DOCTYPE html><title>t</title><body><header>logo</header><nav><li>menu</nav><div class="cookie-notice">ok?</div>'
        '<article><header><h1>A &amp; B</h1></header><p>one<b> two<br>three<p title="a>b">four &eacute;</p>'
        '<script>if (a<b) x("</p>")</script><!-- no --><ul><li>five<li>six</ul><form>mail</form></article>'
        '<section id="comments"><article>nice</article></section><footer>f</footer>'
    )
    assert html_text.main_text(page) == "A & B\n\none two three\n\nfour é\n\nfive\n\nsix"
    assert html_text.main_text("") == "" and html_text.main_text("plain  text <") == "plain text <"
    assert html_text.main_text("<div><p>a</div><p>b <unclosed") == "a\n\nb"


def test_wrappers_of_the_main_part_are_no_noise():
    article = '<article><p>The text</p><div class="share">f t</div></article>'
    replies = '<div id="comments"><article>A much longer reply than the text</article></div>'
    for page in (
        f'<div class="layout has-sidebar">{article}{replies}</div>',
        f'<div class="page comments-open">{article}</div><p>(c)</p>',
        f'<div class="sidebar-layout">{article}{replies}</div><p>(c)</p>',
        '<main class="with-sidebar"><p>The text</p></main>',
        '<p>Some words before it</p><main class="sidebar"><p>The text</p></main>',
        f'<body><form id="aspnetForm"><div class="menu">Home</div>{article}</form>',
        '<body><form id="aspnetForm"><div class="menu">Home</div><div>The text</div></form>',
        '<main><form><p>The text</p></form></main>',
        f"<div>The text</div>{replies}",
        '<div>The text</div><form>Mail</form><div class="sidebar"><article>Teaser</article></div>',
    ):
        assert html_text.main_text(page) == "The text", page


def test_site_furniture_without_telling_names_is_removed(spark):
    words = "red green blue black white grey".split()
    rows = []
    for i in range(40):
        text = " ".join(random.Random(i).choices(words, k=12))
        rows.append((i, f"https://site.example/{i}", f'<div class="x1"><p>Same on every page</p></div><div class="x2"><p>{text}</p></div>'))
        number = f'<div class="post-{i} post"><div><p>Same on every page</p></div><section><p>{text}</p></section></div>'
        rows.append((100 + i, f"https://numbers.example/{i}", number))
    rows += [(98, None, None), (99, "no url", "<p>alone</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r for r in html_text.extract_main_text(spark, pages).collect()}
    assert len(found) == 82 and all("Same" not in r["text"] for r in found.values())
    assert found[0]["text"] and found[100]["text"] == found[0]["text"] and found[98]["n_chars"] == 0 and found[99]["text"] == "alone"


def test_copies_and_fixed_headings_leave_articles_whole(spark):
    def page(i):
        text = " ".join(random.Random(i).choices("red green blue black white grey".split(), k=12))
        return f'<div class="x1"><p>Same on every page</p></div><article><h2>Summary</h2><p>{text}</p></article><div class="x2"><p>{text}</p></div>'

    copied = [(i, f"https://a.example/{i}", page(0 if i < 900 else i).replace("article", "div")) for i in range(1000)]
    marked = [(i, f"https://b.example/{i}", page(i)) for i in range(1000, 1040)]
    pages = spark.createDataFrame(copied + marked, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"].split("\n\n") for r in html_text.extract_main_text(spark, pages).collect()}
    assert all(len(found[i]) == 2 and found[i][0] == found[i][1] for i in range(1000))
    assert all(len(found[i]) == 2 and found[i][0] == "Summary" for i in range(1000, 1040))


def test_archives_round_trip(spark):
    big = "<p>é repeated\r\n\r\n</p>" * 100
    html = {1: big, 2: "small", 3: big, 4: "small", 5: None, 6: big}
    rows = [(i, "http://a.example/\n x" if i == 1 else None, h) for i, h in html.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index, folder = warc.archive_pages(spark, pages)
    found = {r["page_id"]: r for r in warc.read_records(index, folder).collect()}
    for i, text in html.items():
        payload = (text or "").encode()
        assert found[i]["payload_digest"] == hashlib.sha1(payload).hexdigest()
        assert found[i]["payload_bytes"] == len(payload)
        revisit = i in (1, 3)
        assert (found[i]["record_type"], found[i]["refers_to"]) == (("revisit", 6) if revisit else ("response", None))
        assert found[i]["payload"] == (None if revisit else payload)
    assert [r["page_id"] for r in warc.read_records(index.where("page_id = 4"), folder).collect()] == [4]


def test_ranges_join_only_neighbours():
    entries = [("a", 0, 10), ("a", 10, 10), ("a", 10_000_000, 5), ("b", 0, 3)]
    reads = [(path, start, stop, len(inside)) for path, start, stop, inside in warc.joined_ranges(entries)]
    assert reads == [("a", 0, 20, 2), ("a", 10_000_000, 10_000_005, 1), ("b", 0, 3, 1)]


def test_search_by_brute_force(spark):
    chosen = random.Random(5)
    vectors = {i: [chosen.uniform(-1, 1) * (0.5 if d > 20 else 2) for d in range(40)] for i in range(900)}
    vectors |= {i: vectors[7] for i in range(900, 930)}  # ties
    odd = {1000: None, 1001: [float("nan")] * 40, 1002: [None] * 40, 1100: [float("inf")] * 40}
    frame = spark.createDataFrame([*vectors.items(), *odd.items()], "vec_id long, embedding array<float>")
    codes = {r["vec_id"]: r["codes"] for r in frame.select("vec_id", vector_search.quantised(frame.embedding).alias("codes")).collect()}
    want = set()
    for q in range(0, 930, 100):
        scores = sorted((-sum(a * b for a, b in zip(codes[q], codes[i])), i) for i in vectors if i != q)
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:10], 1)}
    assert {tuple(r) for r in vector_search.search(frame).collect()} == want
    assert vector_search.search(frame.limit(0)).count() == 0
    assert vector_search.search(frame.where("vec_id in (0, 1, 2)")).count() == 2


def test_repeated_queries_lose_no_result(spark):
    chosen = random.Random(6)
    rows = [(i, [chosen.uniform(-1, 1) for _ in range(8)]) for i in range(1, 60)]
    one, other = ([chosen.uniform(-1, 1) for _ in range(8)] for _ in range(2))
    rows += [(0, one), (0, one), (100, one), (100, other), (7, rows[6][1])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    codes = [(r["vec_id"], r["codes"]) for r in frame.select("vec_id", vector_search.quantised(frame.embedding).alias("codes")).collect()]
    want = []
    for q in (0, 100):
        own = [c for i, c in codes if i == q]
        scores = sorted((-max(sum(a * b for a, b in zip(mine, c)) for mine in own), i) for i, c in codes if i != q)
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:10], 1)]
    assert sorted(tuple(r) for r in vector_search.search(frame).collect()) == want
