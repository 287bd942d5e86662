import re
import time
from html import unescape

from pyspark.sql import functions as F

from docforge.llm.html_extraction import extract_text, main_text

GOOD = "This is the first paragraph of the story, and it has the words that are in all of the texts that people write."


def test_boilerplate_goes_and_the_article_stays():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header>
      <nav><a href="/">Home</a></nav><div class="cookie-notice"><p>We use cookies on this site, and you can say no to them.</p></div>
      <article class="post"><h1>Head&shy;line &amp; more</h1><p>{GOOD}<script>var t="</p>";</script> A<b>B</b>&nbsp;C<br>D</p>
      <aside>See also</aside><p>Sh.</p><p><a href="#">only a link here</a></p><div id="comments"><p>{GOOD}</p></div></article>
      <form><input><p>Sign up</p></form><footer>&copy; me"""
    assert main_text(page).split("\n") == ["Head\xadline & more", f"{GOOD} AB C D", "Sh.", "only a link here"]


def test_short_blocks_follow_their_nearest_decided_neighbour():
    page = f"<div><a href=a>one</a></div><div>Lost</div><div><a href=b>two</a></div><h2>Title</h2><div>{GOOD}</div><div>End.</div>"
    assert main_text(page) == f"Title\n{GOOD}\nEnd."


def test_unclosed_and_odd_markup():
    assert main_text(f"<div class=ad>Buy<article><p>{GOOD}<p>1 < 2 <!-- <p>no -->yes") == f"{GOOD}\n1 < 2 yes"
    assert main_text("<script>never closed <p>text") == main_text("<") .replace("<", "") == main_text(None) == main_text("") == ""
    assert main_text("<p title='" + "<p>" * 20_000).strip() is not None


def test_unclosed_controls_hide_only_themselves():
    for tag in ("<button>Menu", "<svg><path d=M0>", "<select><option>One", "<noscript>", "<object data=x>", "<button>Menu<button>More</button>"):
        assert main_text(f"<article>{tag}<p>{GOOD}</p><p>End.</p></article>") == f"{GOOD}\nEnd.", tag
    assert main_text(f"<article><p>A <button>Menu</button>b <svg><text>c</text></svg>d</p><noscript><p>No</p></noscript></article>") == "A b d"


def test_pages_without_an_article_in_any_language():
    # Made up for the test.
    stories = ["Вчера вечером в городе открылся новый музей, и сотни жителей пришли посмотреть на первую выставку картин.",
               "Ontem à noite abriu um museu novo na cidade, e centenas de moradores vieram ver a primeira exposição de pinturas.",
               "昨天晚上，城里新开了一座博物馆，几百名居民前来参观第一次画展，大家都很高兴。", "今日は新しい美術館が開きました。多くの人が最初の展覧会を見に来ました。"]
    for story in stories:
        page = f"<ul><li><a href=a>Меню</a></li><li><a href=b>更多</a></li></ul><h1>!</h1><div><p>{story}</p><p>{story}</p></div><footer>©</footer>"
        assert main_text(page).split("\n")[-2:] == [story, story], story
    assert main_text("<div><a href=a>one</a></div><p>Short.</p>") == "Short."


def test_time_does_not_grow_with_the_square_of_open_elements():
    started = time.process_time()
    assert main_text("<div><i>" * 60_000 + "</section><p>x" * 60_000 + "<noscript><object>" * 60_000).startswith("x\nx")
    assert time.process_time() - started < 20


def test_names_of_what_a_page_has_do_not_hide_its_text():
    story = f"<div><p>{GOOD}</p><p>{GOOD}</p></div>"
    kept = f"{GOOD}\n{GOOD}"
    for page in (f'<html class="cookies"><body class="right-sidebar">{story}</body>', f'<article class="post share-enabled">{story}</article>',
                 f'<main id="search">{story}</main>', f'<div id="page" class="has-sidebar no-comments">{story}</div>',
                 f'<div class="right-sidebar"><div class="widget">{story}</div></div>', f"<form id=f>{story}</form>"):
        assert main_text(page) == kept, page
        assert main_text(page + f'<div class="site-footer"><p>{GOOD}</p></div>') == kept, page


def test_boilerplate_goes_from_pages_without_an_article():
    # All text is made up for the test; the comments are longer than the story.
    comment = f'<article class="comment-body"><p>{GOOD}</p></article><div><p>{GOOD}</p></div>'
    for name in ("comments", "comments-area", "comment-list", "disqus_thread", "related-posts"):
        assert main_text(f'<div class="story"><p>{GOOD}</p></div><div id="{name}">{comment * 4}</div>') == GOOD, name
    for name in ("sidebar", "side-bar", "cookie-notice", "newsletter-signup", "post__share", "ad-slot-2", "main-nav"):
        assert main_text(f'<div class="{name}"><p>{GOOD}</p></div><div class="story"><p>{GOOD} A.</p><p>{GOOD} B.</p></div>') == f"{GOOD} A.\n{GOOD} B.", name


def test_articles_come_out_whole(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet").select("html", extract_text(F.col("html")).alias("text"))
    for html, text in pages.collect():
        article = html[html.index("<article>") + 9 : html.index("</article>")]
        blocks = re.split(r"</?(?:p|h1)>", re.sub("</?b>", "", article.replace("<br>", " ")))
        assert text == "\n".join(x for x in (" ".join(unescape(b).split()) for b in blocks) if x)


def test_odd_rows(spark):
    rows = [(1, None), (1, None), (2, ""), (3, "<article><p>" + "a " * 90_000)]
    pages = spark.createDataFrame(rows, "text int, html string")
    found = pages.select("text", extract_text(F.col("html")).alias("t")).collect()
    assert [(r.text, len(r.t)) for r in found] == [(1, 0), (1, 0), (2, 0), (3, 179_999)]
    assert pages.limit(0).select(extract_text(F.col("html"))).count() == 0
