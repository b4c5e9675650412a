"""Product identity, recommendations, models and sketches against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from shelflake import schemas, settings
from shelflake.operators import models as M
from shelflake.operators import products as P
from shelflake.operators.sampling import approx_distinct, approx_quartiles, stratified_sample
from shelflake.operators.sequence import global_sequence


def silver_like(spark, rows):
    data = [(t, 1, img, cat, "2025-01-01 00:00:00", dt.date(2025, 1, 1), None, None, None, None, None, 0, 0.0, 1.0, 1.0,
             " ".join(t.split(" ")[:5])) for cat, t, img in rows]
    return spark.createDataFrame(data, schemas.SILVER_SCHEMA)


def union_find(rows, placeholder):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    keys = {}
    for cat, title, img in rows:
        node = (cat, title)
        find(node)
        for key in ([("i", cat, img)] if img != placeholder else []) + [("n", cat, " ".join(title.split(" ")[:5]))]:
            if key in keys:
                a, b = find(keys[key]), find(node)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                keys[key] = node
    comps = {}
    for node in {(c, t) for c, t, _ in rows}:
        comps.setdefault(find(node), []).append(node)
    out = {}
    for members in comps.values():
        least = min(t for _, t in members)
        for m in members:
            out[m] = (least, len(members))
    return out


def test_identity_clusters_match_union_find(spark):
    ph = settings.PLACEHOLDER_IMAGE_URL
    rnd = random.Random(3)
    rows = []
    for i in range(300):
        cat = rnd.choice(["Cases", "Fans", None])
        brand = rnd.choice(["Acme", "Zed", "Kite", "Orb"])
        title = f"{brand} Model {rnd.randint(1, 40)} extra words {i}"
        img = rnd.choice([ph, ph, f"https://img.example.test/{rnd.randint(1, 60)}.jpg"])
        rows.append((cat, title, img))
    rows.append(("Cases", "Chain A1 x y z tail", "https://img.example.test/c1.jpg"))
    rows.append(("Cases", "Chain A2 x y z tail", "https://img.example.test/c1.jpg"))
    rows.append(("Cases", "Chain A2 x y z other", "https://img.example.test/c2.jpg"))
    got = {(r["Category"], r["Title"]): (r["cluster_id"], r["size"]) for r in P.identity_clusters(silver_like(spark, rows)).collect()}
    assert got == union_find(rows, ph)
    assert got[("Cases", "Chain A2 x y z other")] == ("Chain A1 x y z tail", 3)


def mart_like(spark, rows):
    data = [(name, mrp, price, mrp - price, (mrp - price) / mrp, 0, reviews, rating, None, None, None, None, None, cat, "img",
             dt.date(2025, 1, 1)) for cat, name, price, mrp, reviews, rating in rows]
    return spark.createDataFrame(data, schemas.GOLD_SCHEMA)


def test_recommendations_are_cheaper_and_better(spark):
    rnd = random.Random(5)
    rows = [("Fans", f"Fan {i}", float(rnd.randint(100, 5000)), 6000.0, rnd.randint(0, 500), round(rnd.uniform(1, 5), 1)) for i in range(120)]
    recs = P.recommendations(mart_like(spark, rows)).collect()
    assert recs
    by_name = {r[1]: r for r in rows}
    for r in recs:
        assert r["recommended"] != r["Product_Name"]
        assert by_name[r["recommended"]][2] < by_name[r["Product_Name"]][2]
        assert by_name[r["recommended"]][5] >= by_name[r["Product_Name"]][5]
    better = {a[1] for a in rows if any(b[2] < a[2] and b[5] >= a[5] for b in rows)}
    assert {r["Product_Name"] for r in recs} == better


def test_anomalies_flag_unit_prices(spark):
    rows = [("Fans", f"Fan {i}", 800.0 + i, 1000.0 + i, 10, 4.0) for i in range(50)] + [("Fans", "Odd", 500.0, 6.84, 1, 4.0)]
    flagged = {r["Product_Name"] for r in M.discount_anomalies(mart_like(spark, rows)).where("is_anomaly").collect()}
    assert "Odd" in flagged and len(flagged) < 5


def test_sketches_and_sample(spark):
    df = spark.range(0, 200_000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("c"), (F.col("id") % 7).cast("string"))).alias("g"),
        (F.col("id") % 50_000).cast("string").alias("name"),
        (F.col("id") * 1.0).alias("price"),
    )
    exact = {r["g"]: r["n"] for r in df.groupBy("g").agg(F.countDistinct("name").alias("n")).collect()}
    approx = {r["g"]: r["approx"] for r in approx_distinct(df, "g", "name", "approx").collect()}
    for g, n in exact.items():
        assert abs(approx[g] - n) <= 0.05 * n
    q = approx_quartiles(df, "g", "price").where("g = 'hot'").first()
    hot = sorted(r["price"] for r in df.where("g = 'hot'").select("price").collect())
    for frac, value in ((0.25, q["p25"]), (0.5, q["p50"]), (0.75, q["p75"])):
        rank = hot.index(value)
        assert abs(rank - frac * len(hot)) <= 0.01 * len(hot)
    s1 = stratified_sample(df, 0.01, 11)
    s2 = stratified_sample(df, 0.01, 11)
    assert sorted(r[1] for r in s1.collect()) == sorted(r[1] for r in s2.collect())
    for g, n in {r["g"]: r["count"] for r in df.groupBy("g").count().collect()}.items():
        kept = s1.where(F.col("g") == g).count()
        assert abs(kept - 0.01 * n) <= 4 * math.sqrt(0.01 * n * 0.99) + 1


def test_equal_rows_are_sampled_independently(spark):
    rows = spark.range(4000).select("id", F.lit("same").alias("title"))
    assert 300 < stratified_sample(rows, 0.1, 5, ["id"]).where("title = 'same'").count() < 500


def test_global_sequence_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).cast("string").alias("path")).repartition(7)
    got = sorted((r["seq"], r["path"]) for r in global_sequence(df, ["path"], "seq").collect())
    want = list(enumerate(sorted(r["path"] for r in df.collect()), start=1))
    assert got == want


def test_classifier_learns_categories(spark):
    rnd = random.Random(1)
    words = {"Phone Cases": ["Case", "Cover"], "Ceiling Fans": ["Fan", "Blades"], "Yoga Mats": ["Mat", "Yoga"]}
    rows = []
    for i in range(600):
        cat = rnd.choice(list(words))
        title = f"{rnd.choice(['Acme', 'Zed', 'Kite'])} {rnd.choice(words[cat])} {rnd.randint(1, 99)}"
        rows.append((title, cat, dt.date(2025, 1 + i % 12, 1)))
    df = spark.createDataFrame(rows, "Title string, Category string, scrape_date date")
    pred = M.category_from_title(df, dt.date(2025, 7, 1))
    joined = df.where(F.col("scrape_date") >= F.lit(dt.date(2025, 7, 1))).join(pred, "Title")
    acc = joined.where(F.col("Category") == F.col("predicted")).count() / joined.count()
    assert acc >= 0.9


def test_real_tables_against_brute_force(spark):
    from conftest import data_dir

    from shelflake.plans import layer_queries as L
    from shelflake.plans import product_queries as PQ
    from shelflake.plans import report_queries as RQ

    folder = data_dir("sf0.01")
    silver = L.silver_rows(spark, folder)
    rows = [(r["Category"], r["Title"], r["Image_URL"]) for r in silver.select("Category", "Title", "Image_URL").distinct().collect()]
    got = {(r["Category"], r["Title"]): (r["cluster_id"], r["size"]) for r in PQ.product_identity_clusters(spark, folder).collect()}
    assert got == union_find(rows, settings.PLACEHOLDER_IMAGE_URL)

    exact = {r["Category"]: r["n"] for r in silver.groupBy("Category").agg(F.countDistinct("Product_Name").alias("n")).collect()}
    for r in RQ.approx_distinct_products(spark, folder).collect():
        assert abs(r["approx_products"] - exact[r["Category"]]) <= 0.05 * exact[r["Category"]]

    gold = L.gold_rows(spark, folder)
    prices = {}
    for r in gold.select("Product_Category", "Current_Price").collect():
        prices.setdefault(r[0], []).append(r[1])
    for r in RQ.approx_price_quantiles(spark, folder).collect():
        values = sorted(prices[r["Product_Category"]])
        for frac, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert v in values
            lo, hi = values.index(v), len(values) - 1 - values[::-1].index(v)
            target = frac * len(values)
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * len(values) + 1


def test_classifier_accuracy_on_held_out_runs(spark):
    from conftest import data_dir

    from shelflake.plans import layer_queries as L
    from shelflake.plans import product_queries as PQ

    folder = data_dir("sf0.1")
    pred = PQ.category_from_title_classifier(spark, folder)
    held = L.silver_rows(spark, folder).where(F.col("scrape_date") >= F.lit(PQ.CLASSIFIER_SPLIT))
    hits = held.join(pred, "Title").groupBy("Title").agg(F.max((F.col("Category") == F.col("predicted")).cast("int")).alias("ok"))
    weighted = held.join(hits, "Title").agg(F.avg("ok").alias("acc")).first()["acc"]
    assert weighted >= 0.90


def test_sequence_number_per_group_matches_row_number(spark):
    from pyspark.sql import Window

    from shelflake.operators.sequence import sequence_number

    rnd = random.Random(9)
    # One hot group holding most rows, several small ones and a NULL group.
    rows = [("hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", None]), rnd.randint(0, 10**6), i) for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, k int, i int").repartition(5)
    got = {r["i"]: r["n"] for r in sequence_number(df, ["k", "i"], "n", groups=["g"]).collect()}
    w = Window.partitionBy("g").orderBy("k", "i")
    want = {r["i"]: r["n"] for r in df.select("i", F.row_number().over(w).alias("n")).collect()}
    assert got == want
