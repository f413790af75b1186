"""What belongs to a page's template and what to its article, on invented pages."""

import pytest

from wikiroster.llm import html_text

CASES = {
    "<article><div class='entry-header'><h1>Title</h1></div>text</article>": "Title text",
    "<article><section class='related-work'>one</section><div class='social-science'>two</div></article>": "one two",
    "<article>The <dfn>word</dfn>, a <del>b</del>c</article>": "The word, a bc",
    "<article>one<p class=advert>buy<p>two<p class='comment'>no</p>three</article>": "one two three",
    "<article>a<span class='ad'>buy <span>now</span> here</span>b<ul><li class=ad>buy<li>c</ul></article>": "ab c",
    "<article><img class=ad src=x>after an image</article>": "after an image",
    "<body class='has-sidebar'><main><header>Head</header>text</main><div class='site-footer'>end</div>": "Head text",
    "": "",
}


@pytest.mark.parametrize("page", CASES)
def test_only_what_is_aside_goes(page):
    assert html_text.main_text(page, True, set()) == CASES[page]


def test_a_menu_of_one_section_is_a_class_of_its_own(spark):
    """The host does not mark its articles, and the unnamed menu is on a fifth of its pages; one page deviates."""
    menu = "<div><ul><li>Alpha</li><li>Beta</li><li>Gamma</li><li>Delta</li></ul></div>"
    rows = []
    for k in range(50):
        section = menu.replace("Beta", "Beta!") if k == 10 else menu if k % 5 == 0 else ""
        aside = "<div><b>Shared by three pages</b></div>" if k < 3 else ""
        rows.append((k, "http://a.example/x", f"<body><div>Site name</div>{section}<section>Text of page {k}, long enough to be its article{aside}</section></body>"))
    found = {r["page_id"]: r["text"] for r in html_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = lambda k: f"Text of page {k}, long enough to be its article" + (" Shared by three pages" if k < 3 else "")
    assert {k: t for k, t in found.items() if k != 10} == {k: text(k) for k in range(50) if k != 10}
    assert found[10].endswith(text(10)) and "Site name" not in found[10]
