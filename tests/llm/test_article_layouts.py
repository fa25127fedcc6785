"""Articles of hosts whose pages are not all alike."""

from strata.llm import article

BODY = " ".join(["Running text of a made-up article, long enough to count."] * 8)
PAGE = "<html><body><nav><a href='/'>Home</a></nav>{}<footer>Imprint</footer></body></html>"
AGREED = ">body>div.post>div.content"


def text_of(inner, agreed=AGREED):
    return article.main_text(PAGE.format(inner), agreed).split("\n\n")


def test_headline_and_lead_outside_the_inner_container_stay():
    post = f"<div class='post'><h1>Title</h1><p>Lead.</p><div class='content'><p>{BODY}</p></div><p>Last line.</p></div>"
    assert text_of(post) == ["Title", "Lead.", BODY, "Last line."]


def test_regions_next_to_the_headline_are_left_out():
    post = (
        f"<div class='post'><h1>Title</h1><div class='share'>Share this</div><div class='content'><p>{BODY}</p></div>"
        "<div class='comments'><p>First!</p></div></div>"
    )
    assert text_of(post) == ["Title", BODY]


def test_teaser_at_the_agreed_place_does_not_hide_the_article():
    page = f"<div class='post'><div class='content'><p>Teaser</p></div><div class='share'>x</div></div><div class='story'><p>{BODY}</p></div>"
    assert BODY in text_of(page)


def test_page_of_another_layout_keeps_its_article():
    assert text_of(f"<div class='story'><h2>Title</h2><p>{BODY}</p></div>") == ["Title", BODY]


def test_votes_of_the_host_leave_unmarked_boxes_out(spark):
    box = "<div class='x1'><p>An unmarked box beside the article.</p></div><aside>More</aside>"
    pages = [(i, "http://made.up/a", PAGE.format(f"<div class='post'><h1>T{i}</h1><p>{BODY}</p></div>{box * (i == 3)}")) for i in range(4)]
    got = article.extract_articles(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"T{i}\n\n{BODY}" for i in range(4)}
