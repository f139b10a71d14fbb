import random

from skein.llm import page_text
from skein.llm.page_text import LABELLED_BLOCKS, classify, extract_main_text, grow_tree

TREE = grow_tree(LABELLED_BLOCKS)

# a made-up page with everything that surrounds an article
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><article>x";</script></head>
<body class="has-sidebar"><header><h1>Site name</h1></header><nav><ul><li><a href="/a">Home</a><li><a>News</a></ul></nav>
<!-- <p>comment</p> --><div class="ad">Buy this wonderful thing today, it is really very cheap.</div>
<div id="cookie-notice"><p>We use cookies to do all kinds of things that you may or may not want.</p></div>
<article><header><h1>Caf&eacute; &amp; bar &lt;3</h1></header><p>First   paragraph<br>goes
 on<b>, bold</b>, with <a href="x">a link</a>.<p>No.</p>
<div class="share"><a>Tweet</a></div><script>if (a < b) {}</script><p>Last&nbsp;one &#8212; 1 < 2.</p>
<form><label>Mail</label><input type=text></form><section class="comments"><p>I do not agree at all with this.</p>
</section></article><aside><p>Other things that happened in the world today and yesterday.</p></aside>
<footer>&copy; Site</footer></body></html>"""
TEXT = "Café & bar <3\nFirst paragraph goes on, bold, with a link.\nNo.\nLast one — 1 < 2."


def test_tree_learns_its_table():
    assert all(classify(TREE, row[:-1]) == row[-1] for row in LABELLED_BLOCKS)


def test_article_without_its_surroundings(spark):
    rows = [(1, "u", PAGE, "clash"), (2, None, None, ""), (3, "u", "", ""), (1, "u", PAGE, "clash"),
            (4, "u", "<nav><a>only</a></nav>", ""), (5, "u", "<article><p>" + "word " * 200_000, "")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == 6 and texts[1] == TEXT and texts[2] == texts[3] == texts[4] == ""
    assert texts[5] == ("word " * 200_000).strip()
    assert all(r.n_chars == len(r.text) for r in got)


def test_article_without_article_element():
    p = "<p>" + "some words of a long paragraph that tells a story " * 4
    page = f"<div><a>Home</a></div><div><a>News</a></div><div><h2>A heading here</h2>{p}{p}</div><div>All rights reserved</div>"
    lines = page_text.main_text(page, TREE).split("\n")
    assert lines[0] == "A heading here" and len(lines) == 3


def test_broken_markup_never_fails():
    random.seed(5)
    for _ in range(300):
        cut = sorted(random.sample(range(len(PAGE)), 4))
        page_text.main_text(PAGE[:cut[0]] + PAGE[cut[1]:cut[2]] + PAGE[cut[3]:], TREE)


def test_no_pages(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_wrapped_pages():
    text = "A short text that is the whole page."
    for start in ('<form id="f">', '<div class="has-sidebar">', '<div class="modal">', '<body><form><div class="page">'):
        assert page_text.main_text(f"{start}<article><p>{text}</p></article>", TREE) == text
    for start in ("", "<body><form>", '<div class="has-sidebar">', "<h1>A heading of the page</h1>"):
        assert page_text.main_text(f"{start}<p>{text}</p>", TREE).endswith(text)
    for start in ("<nav>", "<aside>", '<div class="comments">'):
        assert page_text.main_text(f"{start}<article><p>{text}</p></article>", TREE) == ""


def test_short_last_paragraph():
    long = "some words of a long paragraph that tells a story " * 6
    last = "And this is how the long story came to its end after so many years."
    assert page_text.main_text(f"<p>{long}</p><p>{last}</p>", TREE).endswith(last)


def test_every_block_of_an_article_stays():
    random.seed(8)
    for _ in range(400):
        lines = [" ".join(f"w{random.randrange(99)}" for _ in range(random.choice([1, 2, 3, 9, random.randint(1, 200)])))
                 for _ in range(random.randint(1, 12))]
        paragraphs = "".join(f"<p><a>{line}</a></p>" if random.random() < 0.3 else f"<p>{line}</p>" for line in lines)
        page = f"<nav><a>Home</a></nav><article>{paragraphs}</article><footer>Site</footer>"
        assert page_text.main_text(page, TREE).split("\n") == lines


def test_misleading_markup():
    text = "The price of a share has risen since the company told its plans."
    assert page_text.main_text(f'<article><div class="share-price">{text}</div></article>', TREE) == text
    assert page_text.main_text(f'<div class="widget"><p>{text}</p></div>', TREE) == text
    assert page_text.main_text(f"<article><p>{text}</p></article><!-- <p>no end", TREE) == text


def test_no_article_text_is_lost_from_stored_pages(spark, small_dir):
    for row in spark.read.parquet(f"{small_dir}/pages.parquet").select("html").collect():
        blocks = [text for kind, text, _ in page_text.text_blocks(row.html or "") if kind == page_text.ARTICLE]
        assert page_text.main_text(row.html or "", TREE) == "\n".join(blocks)
