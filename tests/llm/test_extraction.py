import html
import re
import time
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import get_physical_plan, with_conflicting_columns
from wayleave.llm import extraction, queries
from wayleave.llm.extraction import extract_text
from wayleave.llm.html_blocks import split_blocks

# The pages are synthetic test data.
ENGLISH_PARAGRAPH = " ".join(
    ["The path runs along the river and it is easy to follow in the summer."] * 4
)
GERMAN_PARAGRAPH = " ".join(
    ["Der Weg folgt dem Fluss und ist im Sommer auch für die Kinder leicht."] * 4
)
KEYWORDS = " ".join(["cheap", "boots", "tents", "maps"] * 8)
MENU_HTML = "<ul><li><a href='/a'>Home</a><li><a href='/b'>Walks</a></ul>"
CASES = {
    "null": (None, []),
    "empty": ("", []),
    "only furniture": (
        f"<nav>{MENU_HTML}</nav><footer>{ENGLISH_PARAGRAPH}</footer>",
        [],
    ),
    "marked article": (
        f"<head><title>T</title><style>p{{}}</style><script>x='</p>'</script></head><header><h1>Site</h1></header>"
        f"<div>{GERMAN_PARAGRAPH}</div><article><header><h1>Title</h1></header><p>Short.<div class='ad'>{GERMAN_PARAGRAPH}</div><p>{KEYWORDS}"
        f"<p>End.</p><section id='comments'><article><p>{GERMAN_PARAGRAPH}</p></article></section></article>"
        f"<aside>{GERMAN_PARAGRAPH}</aside>",
        ["Title", "Short.", KEYWORDS, "End."],
    ),
    "short blocks inherit": (
        f"{MENU_HTML}<div>Welcome</div>{MENU_HTML}<div>{ENGLISH_PARAGRAPH}</div><div>Between.</div><div>{GERMAN_PARAGRAPH}</div><div>Follow us</div>"
        f"<div>{KEYWORDS}</div><div>© Walks</div>",
        [ENGLISH_PARAGRAPH, "Between.", GERMAN_PARAGRAPH],
    ),
    "siblings of good blocks": (
        f"<div><p>Hello</p>{MENU_HTML}</div><div><h2>Head</h2><p>{ENGLISH_PARAGRAPH}</p><p>Last.</p></div><div><p>Bye</p></div>",
        ["Head", ENGLISH_PARAGRAPH, "Last."],
    ),
    "links": (
        f"<article><p>{ENGLISH_PARAGRAPH} <a href=x>See</a>.</p>{MENU_HTML}<h3>More</h3>{MENU_HTML}</article>",
        [f"{ENGLISH_PARAGRAPH} See."],
    ),
    "teaser": (
        f"<div><p>{ENGLISH_PARAGRAPH}</p></div>{MENU_HTML}<article><p>Also new</p></article>",
        [ENGLISH_PARAGRAPH],
    ),
    "notices and forms": (
        f"<body class='has-sidebar'><div class='cookie-notice'>{GERMAN_PARAGRAPH}</div><p>{ENGLISH_PARAGRAPH}</p><form><p>{GERMAN_PARAGRAPH}</p></form>"
        f"<p hidden>{GERMAN_PARAGRAPH}<p style='display: none'>{GERMAN_PARAGRAPH}",
        [ENGLISH_PARAGRAPH],
    ),
    "references and white space": (
        "<article><p> a&amp;b &lt;i&gt;\n\t&#233;&#x21; <b>bo</b>ld<br>line<br> <br>next &amp;amp;"
        "<!-- <p>no --></article>",
        ["a&b <i> é! bold line", "next &amp;"],
    ),
    "furniture in a line": (
        "<main><p>One <button>Share</button>two <span class=ad>x</span>three",
        ["One two three"],
    ),
    "broken markup": (
        "<ARTICLE><P TITLE='a>b'><b>Open 1 < 2</i></div><p>Next<script>never closed <p>",
        ["Open 1 < 2", "Next"],
    ),
    "very long": (
        "<article>" + "<p>Again and again.</p>" * 50_000,
        ["Again and again."] * 50_000,
    ),
    "very long, unmarked": (
        f"<div><p>{ENGLISH_PARAGRAPH}<p>So.</div>" * 5000,
        [ENGLISH_PARAGRAPH, "So."] * 5000,
    ),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(name, page) for name, (page, _) in CASES.items()]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "title string, html string")
    ).withColumn("text", lit(1))
    return dict(extract_text(pages_df).select("title", "text").collect())


@pytest.mark.parametrize("case", CASES)
def test_extracts_main_text(extracted, case):
    assert extracted[case] == "\n\n".join(CASES[case][1])


def test_context_classification_matches_brute_force(spark):
    def is_content(labels: str, i: int) -> bool:
        before = labels[: i + 1].rstrip("ls")
        after = labels[i:].lstrip("ls")
        good_neighbours = before.endswith("G"), after.startswith("G")
        likely_on_opposite_side = (
            "l" in labels[i : len(labels) - len(after)],
            "l" in labels[len(before) : i + 1],
        )
        return all(good_neighbours) or any(
            is_good and has_likely
            for is_good, has_likely in zip(good_neighbours, likely_on_opposite_side)
        )

    label_sequences = [
        "".join(letters)
        for size in range(6)
        for letters in product("GBls", repeat=size)
    ]
    labels_df = spark.createDataFrame(
        [(seq,) for seq in label_sequences], "labels string"
    )
    actual = dict(
        labels_df.select(
            "labels", extraction._classify_by_context(col("labels"))
        ).collect()
    )
    assert actual == {
        seq: "".join("BG"[is_content(seq, i)] for i in range(len(seq)))
        for seq in label_sequences
    }


@pytest.mark.parametrize(
    "unit",
    [
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "<script>",
        "<div>",
        "<b>",
        "</p>",
        "<p><i>",
        "&#1",
        "9",
    ],
)
def test_pathological_markup_parses_in_linear_time(unit):
    start_time = time.process_time()
    split_blocks("&#" + unit * 50_000)
    assert time.process_time() - start_time < 5


def test_rows_are_processed_independently_without_shuffle(spark):
    pages_df = spark.createDataFrame(
        [(None, None, f"<p>{ENGLISH_PARAGRAPH}")] * 2,
        "page_id long, url string, html string",
    )
    assert [row.text for row in extract_text(pages_df).collect()] == [
        ENGLISH_PARAGRAPH
    ] * 2
    assert (
        "Exchange" not in get_physical_plan(extract_text(pages_df))
        and extract_text(pages_df.limit(0)).collect() == []
    )


def test_extracts_complete_articles_from_pages_table(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    text_by_page = {
        row.page_id: row.text for row in queries.page_texts(spark, folder).collect()
    }
    for page in queries.read_table(spark, folder, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in article.split("<p>")
        )
        assert text_by_page[page.page_id] == "\n\n".join(
            " ".join(words) for words in blocks if words
        )
