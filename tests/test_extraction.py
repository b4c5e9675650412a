"""Cards rendered from known rows come back out of the page unchanged."""

from __future__ import annotations

import html as H

import pyarrow as pa
from pyspark.sql import functions as F

from shelflake.functions import cards as C
from shelflake.operators import extraction as X

# Made-up listings for the test, with entities, quotes and odd spacing.
LISTINGS = [
    {"Title": 'Acme 32" Smart TV, Black & Grey', "Number_of_Reviews": "1,234", "Rating": "4.3 out of 5 stars, rating details",
     "Bought_Last_Month": "2K+ bought in past month", "Price_After_Discount": "1,03,490", "MRP": "₹1,29,999",
     "Image_URL": "https://img.example.test/1.jpg", "stars": ["61%", "20%", "9%", "3%", "7%"]},
    {"Title": "Zed  Kettle™ 1.5 L", "Number_of_Reviews": "null", "Rating": "null", "Bought_Last_Month": "null",
     "Price_After_Discount": "899", "MRP": "null", "Image_URL": "null", "stars": None},
    {"Title": "null", "Number_of_Reviews": "87", "Rating": "3.9 out of 5 stars, rating details",
     "Bought_Last_Month": "100+ bought in past month", "Price_After_Discount": "null", "MRP": "₹6.84",
     "Image_URL": "data:image/gif;base64,R0lGOD", "stars": ["null", "50%", "20%", "20%", "10%"]},
]


def e(text):
    return H.escape(text, quote=True)


def render_card(row, hidden_popover=False, hidden_price=False, four_rows=False, close=True):
    parts = ['<div data-cy="asin-faceout-container" class="puis-card-container">']
    if row["Image_URL"] != "null":
        parts.append(f'<div class="a-section aok-relative s-image-fixed-height"><img class="s-image" src="{e(row["Image_URL"])}"></div>')
    if row["Title"] != "null":
        parts.append(f'<div data-cy="title-recipe"><a href="/dp/x"><h2><span>{e(row["Title"])}</span></h2></a></div>')
    block = []
    if row["Rating"] != "null":
        block.append(f'<span><a class="a-popover-trigger a-declarative" aria-label="{e(row["Rating"])}" href="#"><i class="a-icon"></i></a></span>')
    if row["Number_of_Reviews"] != "null":
        block.append(f'<a href="#r"><span class="a-size-base s-underline-text">{e(row["Number_of_Reviews"])}</span></a>')
    if row["Bought_Last_Month"] != "null":
        block.append(f'<div class="a-row"><span class="a-size-base a-color-secondary">{e(row["Bought_Last_Month"])}</span></div>')
    if block:
        parts.append('<div data-cy="reviews-block">' + "".join(block) + "</div>")
    price = []
    if row["Price_After_Discount"] != "null":
        if hidden_price:
            price.append('<span class="a-price-whole" style="display: none">1</span>')
        price.append(f'<span class="a-price"><span class="a-offscreen">₹x</span><span class="a-price-whole">{e(row["Price_After_Discount"])}</span></span>')
    if row["MRP"] != "null":
        price.append(f'<span class="a-price a-text-price"><span class="a-offscreen">{e(row["MRP"])}</span><span aria-hidden="true">{e(row["MRP"])}</span></span>')
    parts.append('<div data-cy="price-recipe">' + "".join(price) + "</div>")
    if row["stars"] is not None:
        if hidden_popover:
            parts.append('<div class="a-popover" style="display: none"><table id="histogramTable">'
                         + "".join(f'<li><span class="a-text-left">{k} star</span><span class="a-text-right">1%</span></li>' for k in range(5, 0, -1))
                         + "</table></div>")
        stars = list(zip(range(5, 0, -1), row["stars"]))[: 4 if four_rows else 5]
        lis = "".join(
            f'<li><span class="a-text-left">{k} star</span><span class="a-text-right"> {v} </span></li>' for k, v in stars if v != "null"
        ) + ("<li><span>no label</span></li>" if "null" in row["stars"] else "")
        parts.append(f'<div class="a-popover" style="width: 300px"><table id="histogramTable">{lis}</table></div>')
    parts.append("</div>" if close else "")
    return "".join(parts)


def page(cards):
    return ("<!doctype html><html><head><script>var s='</p><li>';</script></head><body><nav><ul><li>Home<li>Deals</ul></nav>"
            '<div class="s-main-slot">' + "".join(cards) + "</div></body></html>")


def test_round_trip_fields_and_histogram():
    got = C.extract_page(page([render_card(r) for r in LISTINGS]))
    assert [g["position"] for g in got] == [1, 2, 3]
    for row, card in zip(LISTINGS, got):
        for field in X.FIELDS:
            assert card[field] == row[field], (field, card[field], row[field])
        want = row["stars"] or ["null"] * 5
        assert [card[s] for s in X.STARS] == want
        assert card["histogram"] == C.render_histogram(want)


def test_special_pages():
    assert C.extract_page("<html><body><p>Sorry, we just need to make sure you're not a robot.</p></body></html>") == []
    four = C.extract_page(page([render_card(LISTINGS[0], four_rows=True)]))[0]
    assert [four[s] for s in X.STARS] == ["null"] * 5
    hidden = C.extract_page(page([render_card(LISTINGS[0], hidden_popover=True, hidden_price=True)]))[0]
    assert [hidden[s] for s in X.STARS] == LISTINGS[0]["stars"]
    assert hidden["Price_After_Discount"] == LISTINGS[0]["Price_After_Discount"]
    unclosed = C.extract_page(page([render_card(LISTINGS[0], close=False), render_card(LISTINGS[1])]))
    assert [c["Title"] for c in unclosed] == [LISTINGS[0]["Title"], LISTINGS[1]["Title"]]
    assert unclosed[0]["card_html"].count("asin-faceout-container") == 1


def test_broken_markup_never_fails():
    card = render_card(LISTINGS[0])
    for broken in ("<![foo", "<![foo[ x", "<![if IE]>", "<![CDATA[ x ]]>", "<!", "<!-", "</", "</ >", "<?x", "<a href='", "&#xZ;", "<!DOCTYPE [<!x>"):
        for text in (broken + page([card]), page([card, broken]), page([card]) + broken, page([broken + card])):
            C.extract_page(text)
        assert [c["Title"] for c in C.extract_page(page([card]) + broken)] == [LISTINGS[0]["Title"]]
    assert C.extract_page(page(["<![foo>", card]))[0]["card_html"] == card


def test_unclosed_cards_end_with_their_list():
    item = '<li data-cy="asin-faceout-container"><div data-cy="title-recipe"><h2><span>{}</span></h2></div>'
    first, last = item.format("one"), item.format("two")
    found = C.extract_page(f"<ul>{first}{last}</ul><footer><span class='a-price-whole'>9</span></footer>")
    assert [card["card_html"] for card in found] == [first, last]
    assert [card["Price_After_Discount"] for card in found] == ["null", "null"]
    # A stray end tag of an inline element does not close the card.
    found = C.extract_page(f"<b><ul>{first}</b><span class='a-price-whole'>9</span></li></ul></b>")
    assert found[0]["Price_After_Discount"] == "9" and found[0]["card_html"].endswith("</li>")


def test_pages_to_batches_numbers_per_run_and_category(spark):
    import datetime as dt

    p1 = page([render_card(r) for r in LISTINGS])
    p2 = page([render_card(LISTINGS[0])])
    pages = spark.createDataFrame(
        [
            (10, "TVs", 2, "u2", dt.datetime(2025, 7, 19, 3, 0, 0), p2),
            (11, "TVs", 1, "u1", dt.datetime(2025, 7, 19, 3, 47, 20), p1),
            (12, "Kettles", 1, "u3", dt.datetime(2025, 7, 19, 2, 0, 0), p2),
        ],
        "page_id bigint, category string, page_no int, url string, captured_at timestamp, html string",
    )
    rows = X.pages_to_batches(pages).collect()
    assert {r["source_file"] for r in rows} == {"data/20250719_034720.csv"}
    assert {r["TIMESTAMP"] for r in rows} == {"2025-07-19 03:47:20"}
    tvs = sorted((int(r["Product_ID"]), r["Title"]) for r in rows if r["Category"] == "TVs")
    assert [t for _, t in tvs] == [LISTINGS[0]["Title"], LISTINGS[1]["Title"], LISTINGS[2]["Title"], LISTINGS[0]["Title"]]
    quality = {r["page_id"]: r for r in X.extraction_quality(pages).collect()}
    assert quality[11]["cards"] == 3 and quality[11]["no_title"] == 1 and quality[11]["no_histogram"] == 1


def test_stored_pages_never_fail(spark):
    import os

    from conftest import data_dir

    for scale in ("sf0.001", "odd"):
        folder = data_dir(scale)
        pages = spark.read.parquet(os.path.join(folder, "result_pages.parquet"))
        expected = {r["page_id"]: r["html"].count('data-cy="asin-faceout-container"') for r in pages.collect()}
        got = {}
        for r in X.extract_cards(pages).collect():
            got.setdefault(r["page_id"], []).append(r["position"])
        assert {k: v for k, v in expected.items() if v} == {k: len(v) for k, v in got.items()}
        assert all(sorted(v) == list(range(1, len(v) + 1)) for v in got.values())
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "pages.parquet")).select("page_id", "html")
    assert X.extract_all(docs).count() == 0


def test_page_rows_are_handed_on_in_slices(spark, monkeypatch):
    card = render_card(LISTINGS[0])
    pages = [(k, card * 3) for k in range(40)]
    seen = []
    as_batch = X._as_batch
    monkeypatch.setattr(X, "_SLICE", 5 * len(card * 3))
    monkeypatch.setattr(X, "_as_batch", lambda rows, schema: seen.append(len(rows)) or as_batch(rows, schema))
    taken = {}

    class Pages:
        """Stands for a frame of pages and keeps the function that a task would run."""

        def select(self, *_):
            return self

        def mapInArrow(self, function, _):
            taken["extract"] = function

    monkeypatch.setattr(X, "_spread", lambda frame: frame)
    X.extract_all(Pages(), ["Title"])
    batch = pa.record_batch({"page_id": [k for k, _ in pages], "html": [html for _, html in pages]})
    out = list(taken["extract"](iter([batch])))
    assert sum(len(part) for part in out) == 120
    assert max(seen) == 15


def test_workers_get_few_megabytes_of_pages_at_once(spark):
    pages = spark.range(0, 600, 1, 1).select(F.col("id").alias("page_id"), F.repeat(F.lit("x"), 50_000).alias("html"))
    assert X.extract_cards(pages).count() == 0

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [batch.nbytes]})

    taken = [row["bytes"] for row in pages.mapInArrow(sizes, "bytes bigint").collect()]
    assert sum(taken) > 30_000_000 and max(taken) < 5_000_000
