"""Article text around adverts and asides, with weights learned from stored pages and without."""

import html
import os
import re

import pytest
from pyspark.sql import functions as F

from dimloom.llm import pages


def words(letter, n):
    return " ".join(f"{letter}{i}" for i in range(n))


# Pages made up for the test: text before and after something that is no article text.
MENU, FOOTER = "<html><body><nav><a>Home</a> <a>News</a> <a>About us</a></nav>", "<footer>Contact us here</footer></body></html>"
CASES = [
    ("article", 20, f"<div class='ad'>{words('x', 15)}</div>", 80),
    ("article", 80, f"<aside>{words('x', 15)}</aside>", 20),
    ("article", 80, f"<aside><p>{words('x', 60)}</p></aside>", 50),
    ("div", 20, f"<aside><blockquote><p>{words('x', 200)}</p></blockquote></aside>", 50),
]


@pytest.fixture(scope="module")
def stored(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))


@pytest.mark.parametrize("element, before, aside, after", CASES)
def test_text_on_both_sides_of_an_aside_stays(stored, element, before, aside, after):
    page = f"{MENU}<{element}><p>{words('a', before)}</p>{aside}<p>{words('b', after)}</p></{element}>"
    page += f"<div class='comments'><p>{words('c', 90)}</p></div>{FOOTER}"
    for weights in ({}, pages.train(stored)):
        assert pages.main_text(page, weights) == f"{words('a', before)} {words('b', after)}"


def test_stored_pages_give_their_article(stored):
    rows = stored.select("page_id", "html").where(F.lower("html").contains("<article")).collect()
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in pages.main_texts(stored).collect()}
    assert len(got) == stored.count() and rows
    for r in rows:
        article = re.search(r"<article[^>]*>(.*?)</article>", r["html"], re.DOTALL | re.IGNORECASE)[1]
        plain = re.sub(r"</?(?:b|i|em|strong|a|span)\b[^>]*>", "", re.sub(r"<(script|style)\b.*?</\1>|<!--.*?-->", " ", article, flags=re.DOTALL))
        want = " ".join(html.unescape(re.sub(r"<[^>]+>", " ", plain)).split())
        assert got[r["page_id"]] == (want, len(want))
