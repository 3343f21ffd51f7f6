import re
from html import unescape

from macadam.llm import queries
from macadam.llm.extraction import extract_main_text
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_rows_equal, sql_rows

# The pages and their text are synthetic.
PROSE = " ".join(
    ["The road to the coast was closed for a week in the spring of that year."] * 4
)
COMMENT_TEXT = PROSE.replace("road", "way")
TAGS = " | ".join(["roads", "coast", "weather", "travel", "spring"] * 4)
LINKS = '<div><a href="/">Home</a> <a href="/news">News</a> | <a href="/about">About us</a></div>'

PAGES = {
    None: "",
    "": "",
    "<p>Hello": "",
    "<![odd[ x ]]><a <b>< p></div></a><!-- open": "",
    PROSE: PROSE,
    f"{LINKS}<p>Edition 3</p><h1>Closed</h1><p>{PROSE}<p>Really.<p>{PROSE}<p>Print</p>{LINKS}": (
        f"Closed\n{PROSE}\nReally.\n{PROSE}"
    ),
    f"<p>{PROSE}</p><p>{TAGS}</p><p>Top</p><p>&copy; {PROSE[:90]}</p>": PROSE,
    f"<nav>Menu</nav><p>Dear all,</p><p>{PROSE}</p><p>Yours.</p><footer>{COMMENT_TEXT}</footer>": (
        f"Dear all,\n{PROSE}\nYours."
    ),
    f"""<body class="sidebar"><div class="has-sidebar"><p class="ad">{COMMENT_TEXT}<p>{PROSE}</div>
    <div id="cookieNotice">{COMMENT_TEXT}</div><div role="complementary">{COMMENT_TEXT}</div>
    <section class="user-comments"><article>{COMMENT_TEXT}</article></section>""": PROSE,
    f"""<title>{COMMENT_TEXT}</title><p>{COMMENT_TEXT}</p><article><header><h1>Closed</h1>By a writer</header>
    <p>{TAGS}</p><aside>{COMMENT_TEXT}</aside><p>Short.</p><form><p>{COMMENT_TEXT}</p></form>{LINKS}
    <div hidden>{COMMENT_TEXT}</div></article>""": f"Closed\n{TAGS}\nShort.",
    """<article><p> R&amp;D&nbsp;&#233;t&eacute;\n\t<b>bo</b>ld<script>"</p>"</script> &amp;lt;
    <a href="/x">link</a><br>same<br> <br>next<ul><li>one<li>two</ul><style>p {}</style>""": (
        "R&D été bold &lt; link same\nnext\none\ntwo"
    ),
    f'<form><p>{COMMENT_TEXT}</p><div class="post"><p>{TAGS}</p></div></form>': TAGS,
    f'<p>{COMMENT_TEXT}</p><h1>Closed</h1><div class="entry-content"><p>Yes.</p></div>': "Closed\nYes.",
    f"<h1>Comments</h1><p>{PROSE}</p><h3>2 Comments</h3><p>{COMMENT_TEXT}</p>": f"Comments\n{PROSE}",
    "<div>" * 20_000 + f"<p>{PROSE}</p></i>" * 3000: "\n".join([PROSE] * 3000),
}


def test_extracts_main_text_without_boilerplate(spark):
    expected = list(PAGES.items()) * 2
    pages = table(
        spark, "html string, text string", [(html, "old") for html, _ in expected]
    )
    assert_rows_equal(
        extract_main_text(with_conflicting_columns(pages)).select("html", "text"),
        expected,
    )


def test_extracts_full_article_from_generated_pages(spark, tables):
    expected = []
    for page_id, url, html in sql_rows("SELECT page_id, url, html FROM pages", tables):
        article = "".join(re.findall(r"(?s)<article>(.*)</article>", html or ""))
        blocks = (
            " ".join(unescape(part).split()) for part in re.split(r"<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, tables), expected)
