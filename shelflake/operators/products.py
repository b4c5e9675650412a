"""Product identity and recommendations.

No listing carries a stable product key, so products are recovered from the
listings themselves. Both jobs avoid comparing listings pairwise: identity
propagates labels through shared keys, and recommendations offer each product
the best cheaper one of every group it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflake import settings
from shelflake.operators.joins import checked_broadcast
from shelflake.operators.layers import latest_per_group
from shelflake.session import shared_dir

# Internal stand-in for a NULL category, so joins on the key never drop it.
_NO_CATEGORY = "\u0000"

# Products of one date that a task compares: each becomes a row for every word of its name there.
_PRODUCTS_A_TASK = 50_000


def identity_clusters(silver: DataFrame, placeholder: str = settings.PLACEHOLDER_IMAGE_URL) -> DataFrame:
    """Connected components of titles linked by a shared image or short name.

    Nodes are distinct (Category, Title) pairs. Instead of linking every two
    nodes of a key (quadratic for a popular key), nodes and keys form a
    bipartite graph and labels spread by two aggregations per round: each
    key takes the least label of its nodes, each node the least label of its
    keys. Labels start as the title, so at the fixed point a node's label is
    the least title of its component. Each round's labels are checkpointed
    to the shared folder to keep the plan small. It ends when a round changes
    nothing; labels only ever get smaller, so it does.
    """
    shared_dir(silver.sparkSession)
    cat = F.coalesce(F.col("Category"), F.lit(_NO_CATEGORY)).alias("cat")
    rows = silver.select(cat, "Title", "Image_URL", "Product_Name").where(F.col("Title").isNotNull())
    by_image = rows.where(F.col("Image_URL") != placeholder).select(
        "cat", "Title", F.concat(F.lit("i:"), F.col("Image_URL")).alias("key")
    )
    by_name = rows.select("cat", "Title", F.concat(F.lit("n:"), F.col("Product_Name")).alias("key"))
    edges = by_image.unionByName(by_name).distinct().checkpoint()
    # Every title has a short name and so an edge.
    labels = edges.select("cat", "Title").distinct().withColumn("label", F.col("Title")).checkpoint()
    while True:
        key_label = edges.join(labels, ["cat", "Title"]).groupBy("cat", "key").agg(F.min("label").alias("klabel"))
        node_label = edges.join(key_label, ["cat", "key"]).groupBy("cat", "Title").agg(F.min("klabel").alias("nlabel"))
        stepped = labels.join(node_label, ["cat", "Title"], "left").select(
            "cat", "Title", F.least(F.col("label"), F.coalesce("nlabel", "label")).alias("label"), F.col("label").alias("old")
        )
        # Pointer jumping: a label is itself a node of the component, so a
        # node may take its label's label, halving the remaining distance.
        hop = stepped.select("cat", F.col("Title").alias("label"), F.col("label").alias("hop"))
        updated = (
            stepped.join(hop, ["cat", "label"], "left")
            .select("cat", "Title", F.least(F.col("label"), F.coalesce("hop", "label")).alias("label"), "old")
            .checkpoint()
        )
        labels = updated.drop("old")
        if updated.where(F.col("label") != F.col("old")).isEmpty():
            break
    sizes = labels.groupBy("cat", "label").agg(F.count(F.lit(1)).alias("size"))
    out = labels.join(sizes, ["cat", "label"])
    category = F.when(F.col("cat") == _NO_CATEGORY, F.lit(None).cast("string")).otherwise(F.col("cat"))
    return out.select(category.alias("Category"), "Title", F.col("label").alias("cluster_id"), "size")


def better_value(products: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cheaper products of the same category and date that are rated at least as high.

    ``products`` has one row per Product_Category, Product_Name and Scrape_Date
    with its ``price`` and ``rating``. Every word of a name is a group of similar
    products, and so is the whole category. In each group a product is offered the
    best-rated cheaper one, so it gets an offer whenever a better value exists.
    Offers that several of its words lead to come first. No two products are paired:
    a group is put in order of price once, and each product sees the best before it.
    Columns named in ``carry`` come along as ``recommended_<name>`` and decide nothing.
    """
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.lower("Product_Name"), r"\s+")))
    rated = products.where("rating is not null and price is not null")
    dealt = rated.select("Product_Category", "Scrape_Date", "Product_Name", "price", "rating", *carry, F.explode(words).alias("word"))
    group = Window.partitionBy("Product_Category", "Scrape_Date", "word")
    own = F.struct("rating", (-F.col("price")).alias("less"), F.col("Product_Name").alias("name"), *carry)
    before = F.max(own).over(group.orderBy("price").rowsBetween(Window.unboundedPreceding, -1))
    # Of products at one price, the first has only cheaper ones before it, and so the least offer, or none.
    peers = Window.partitionBy("Product_Category", "Scrape_Date", "word", "price")
    offered = dealt.select("*", F.struct(before.alias("offer")).alias("before")).select("*", F.min("before").over(peers)["offer"].alias("offer"))
    met = offered.where(F.col("offer.rating") >= F.col("rating"))
    product = ["Product_Category", "Product_Name", "Scrape_Date", "price", "rating", *carry]
    found = met.groupBy(*product, "offer").agg(F.count_if(F.col("word") != "").alias("shared_words"))
    return found.select(
        *product,
        F.col("offer.name").alias("recommended"),
        (-F.col("offer.less")).alias("recommended_price"),
        F.col("offer.rating").alias("recommended_rating"),
        *[F.col(f"offer.{name}").alias(f"recommended_{name}") for name in carry],
        "shared_words",
    )


def _products_by_date(mart: DataFrame) -> DataFrame:
    """One row per product and date, with its lowest price and highest rating."""
    shared_dir(mart.sparkSession)
    return mart.groupBy("Product_Category", "Product_Name", "Scrape_Date").agg(
        F.min("Current_Price").alias("price"), F.max("Avg_Rating").alias("rating")
    ).checkpoint()


def recommendations(mart: DataFrame) -> DataFrame:
    """Better-value alternatives for each product on its category's newest date, most similar first."""
    found = better_value(latest_per_group(_products_by_date(mart), "Product_Category", "Scrape_Date"))
    order = [F.desc("shared_words"), F.desc("recommended_rating"), F.asc("recommended_price"), F.asc("recommended")]
    own = Window.partitionBy("Product_Category", "Product_Name").orderBy(*order)
    return found.drop("Scrape_Date").withColumn("rank", F.row_number().over(own))


def recommendation_hits(mart: DataFrame) -> DataFrame:
    """How many recommended products are still listed, and still cheaper, on the category's next date.

    Each product brings its own price on that date along. A category's products of
    one date are brought together before their words multiply them, so that all
    later steps find their rows in place.
    """
    products = _products_by_date(mart)
    days = products.select(F.col("Product_Category").alias("of"), F.col("Scrape_Date").alias("on")).distinct()
    following = days.withColumn("next_date", F.lead("on").over(Window.partitionBy("of").orderBy("on"))).where("next_date is not null")
    seen = Window.partitionBy("Product_Category", "Product_Name").orderBy("Scrape_Date")
    later = products.select("*", F.lead(F.struct("Scrape_Date", "price")).over(seen).alias("later"))
    day = F.col("Product_Category").eqNullSafe(F.col("of")) & (F.col("Scrape_Date") == F.col("on"))
    next_price = F.when(F.col("later.Scrape_Date") == F.col("next_date"), F.col("later.price")).alias("next_price")
    dated = later.join(checked_broadcast(following), day).select(*products.columns, "next_date", next_price)
    tasks = 1 + products.count() // _PRODUCTS_A_TASK
    found = better_value(dated.repartition(tasks, "Product_Category", "Scrape_Date"), carry=("next_date", "next_price"))
    cheaper = F.coalesce(F.col("recommended_next_price") < F.col("price"), F.lit(False))
    return found.groupBy("Product_Category", "Product_Name", "Scrape_Date", "next_date").agg(
        F.sort_array(F.collect_set("recommended")).alias("recommended"),
        F.count_if(cheaper).alias("hits"),
        F.avg(cheaper.cast("int")).alias("hit_rate"),
    )
