from editsurge.llm import webtext

PAGE = ("<html><head><title>t</title><style>p{}</style></head><body><nav><ul><li><a href='/'>Home</a></ul></nav><header>Site</header>"
        "<div class='cookie-notice'>We use</div><article><header><h1>A &amp;amp; B</h1></header><p class=\"x>y\">one\n <b>two<br>three</p>"
        "<p>four<p>five &lt;6<aside>side</aside><form>mail<input></form><div id=comments><p>nice!</div><script>var a='</p>'</script>"
        "</article><footer>&copy; me</footer>")


def test_main_text_of_articles_and_of_pages_without(spark):
    plain = [(f"<body><div class=top>Always the same words</div><div><p>Text number {i}</p><p>and more {i * 7}</p></div>") for i in range(8)]
    rows = [(0, "http://a.b/1", PAGE, "x"), (1, None, None, "x"), (2, "http://a.b/2", "", "x"), (3, "", "just text", "x"),
            (4, "http://c.d/", "<article></article><p>out", "x"), *[(10 + i, f"http://s.t/{i}", p, "x") for i, p in enumerate(plain)]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.id: r.text for r in webtext.extract_main_text(pages).collect()}
    assert got[0] == "A &amp; B\none two three\nfour\nfive <6"
    assert [got[i] for i in (1, 2, 3)] == ["", "", "just text"]
    assert [got[10 + i] for i in range(8)] == [f"Text number {i}\nand more {i * 7}" for i in range(8)]
    assert webtext.extract_main_text(pages.limit(0)).count() == 0


def test_names_of_wrappers_do_not_hide_the_article():
    read = lambda page: [text for _, _, text, _ in webtext.text_blocks(page)]
    for page in ("<body class='has-sidebar'><article>own</article>", "<div class='page no-ads'><article>own</article></div>",
                 "<article class='post comments-open'>own</article>", "<html class=cookie><body id=banner><main role=navigation>own</main>",
                 "<div class='social'><main><article>own</article></main></div>", "<main><div class=promo><article>own</article></div></main>",
                 "<form id=page><a>x</a><article>own</article></form>", "<body class=ads><div class='with-sidebar'>own</div>",
                 "<article>own<div id=comments><article class=comment>a much longer remark</article></div></article>",
                 "<main>own<ol class=comment-list><li><article>first remark</article><li><article>second</article></ol></main>",
                 "<div class='site_header'>s</div><div class='ad-slot-3'>s</div><div class='top cookie-notice'>s</div><p>own"):
        assert read(page) == ["own"], page


def test_what_a_site_repeats_in_its_articles_is_removed(spark):
    # Made-up sites: the same box in every main element, pages that are near copies of each other, and an article that is a box itself.
    story = " ".join(f"word{i}" for i in range(40))
    boxes = [f"<main><p>Text number {i}</p><p>Get our letter</p><div><b>Ann</b> writes here</div></main>" for i in range(8)]
    copies = [f"<article><h1>Title</h1><p>{story}</p><p>Read {i} times</p></article>" for i in range(8)]
    teasers = [f"<article>Our offer</article><div>Long text number {i}</div>" for i in range(8)]
    pages = spark.createDataFrame([(10 * k + i, f"http://site{k}/{i}", p) for k, site in enumerate([boxes, copies, teasers]) for i, p in enumerate(site)],
                                  "page_id long, url string, html string")
    got = {r.id: r.text for r in webtext.extract_main_text(pages).collect()}
    assert [got[i] for i in range(8)] == [f"Text number {i}" for i in range(8)]
    assert [got[10 + i] for i in range(8)] == [f"Title\n{story}\nRead {i} times" for i in range(8)]
    assert [got[20 + i] for i in range(8)] == [f"Long text number {i}" for i in range(8)]


def test_headings_and_blocks_between_an_articles_own_stay(spark):
    # A made-up site whose articles share headings, a line in their middle, and a box before and after them.
    pages = [f"<article><p>Share this</p><h2>Abstract</h2><p>Finding {i}</p><p>No funding was received.</p><h2>References</h2><p>Book {i * 3}</p>"
             "<h3>Letter</h3><p>Get our letter</p></article>" for i in range(40)]
    table = spark.createDataFrame([(i, "http://journal/", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    got = {r.id: r.text for r in webtext.extract_main_text(table).collect()}
    assert got == {i: f"Abstract\nFinding {i}\nNo funding was received.\nReferences\nBook {i * 3}" for i in range(40)}


def test_deeply_nested_markup():
    n = 60_000
    for page in ("<div>x" * n, "<b><p>x" * n, "<b>" * n + "</i>x" * n, "<b>" * n + "<p>x" * n):
        blocks = webtext.text_blocks(page)
        assert sum(len(b[2].replace(" ", "")) for b in blocks) == n and max(len(b[0]) for b in blocks) < 40
