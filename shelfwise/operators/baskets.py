"""What customers buy together, and what to suggest to them.

A basket is the set of products that one customer bought in a shop on one day.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.names import by_normal_name
from shelfwise.operators.ordering import top_k
from shelfwise.operators.sales import by_customer
from shelfwise.session import stored

CUSTOMERS_AT_ONCE = 2048
PRODUCTS_AT_ONCE = 2048
VIA_AT_ONCE = 2048


def bought_together(merged_with_customer: DataFrame, least: int = 2) -> DataFrame:
    """Sets of two or more products that ``least`` or more baskets hold, with their baskets and shops.

    A set is left out if a larger one that contains it is in as many baskets;
    so one row tells all there is to say about a group of products that are
    always bought together, however large it is.

    The products of a basket are ordered from the rarest to the most popular.
    Each set is found in the group of its rarest product, from what follows
    that product in its baskets. Equal remainders are counted before they are
    shuffled: a very popular product has many baskets, but few products are
    more popular, so its group stays small.
    """
    lines = by_customer(merged_with_customer.where("ts IS NOT NULL AND qty > 0 AND product IS NOT NULL"))
    named = by_normal_name(lines.select("shop", "customer", F.to_date("ts").alias("day"), "product").distinct()).distinct()
    basket = F.xxhash64("shop", "customer", "day", F.lit("basket"))
    rows = stored(named.select("shop", F.struct("shop", "customer", "day").alias("basket"), basket.alias("mark"), "product"), "basket-lines")
    often = rows.groupBy("product").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    baskets = rows.join(often, "product").groupBy("basket").agg(
        F.first("shop").alias("shop"), F.first("mark").alias("mark"), F.array_sort(F.collect_list(F.struct("n", "product"))).alias("held"))
    products = F.transform("held", lambda x: x["product"])
    rests = baskets.where("size(held) > 1").select("shop", "mark", F.posexplode(products).alias("at", "rarest"), products.alias("all")).select(
        "shop", "mark", "rarest", F.expr("slice(all, at + 2, size(all))").alias("rest")).where("size(rest) > 0")
    counted = rests.groupBy("rarest", "rest", "shop").agg(F.count("*").alias("n"), F.bit_xor("mark").alias("mark"))
    sets = counted.groupBy("rarest").applyInPandas(
        lambda rows: _common_sets(rows, least), "products array<string>, baskets bigint, shops bigint, mark bigint")
    # Sets in the same baskets have the same mark; the largest of them contains the others.
    return (sets.groupBy("baskets", "mark").agg(F.max_by(F.struct("products", "shops"), F.size("products")).alias("set"))
            .select(F.array_sort("set.products").alias("products"), "baskets", "set.shops"))


def _common_sets(rows: pd.DataFrame, least: int) -> pd.DataFrame:
    """For every possible choice of baskets, the products that all of them hold beside the rarest one.

    Choices are numbers with a bit for each row. From all rows on, each found
    choice is narrowed to the rows that hold one more product.
    """
    holders: dict[str, int] = {}
    for at, rest in enumerate(rows["rest"]):
        for product in rest:
            holders[product] = holders.get(product, 0) | 1 << at
    counts, marks, shops = rows["n"].tolist(), rows["mark"].tolist(), rows["shop"].tolist()
    everything = (1 << len(rows)) - 1
    found, waiting, seen = [], [everything], {everything}
    while waiting:
        choice = waiting.pop()
        own = [at for at, bit in enumerate(bin(choice)[:1:-1]) if bit == "1"]
        baskets = sum(counts[at] for at in own)
        if baskets < least:
            continue
        held = [product for product, rows_of in holders.items() if choice & rows_of == choice]
        if held:
            mark = int(np.bitwise_xor.reduce(np.asarray([marks[at] for at in own], np.int64)))
            found.append(([rows["rarest"].iloc[0], *held], baskets, len({shops[at] for at in own}), mark))
        for rows_of in holders.values():
            narrowed = choice & rows_of
            if narrowed and narrowed not in seen:
                seen.add(narrowed)
                waiting.append(narrowed)
    return pd.DataFrame(found, columns=["products", "baskets", "shops", "mark"])


def _shared(rows: DataFrame, by: str, of: str, weight: Column) -> DataFrame:
    """``shop, of, other, weight``: for two values of ``of``, the sum of ``weight`` over the values of ``by`` that both occur with."""
    others = rows.select("shop", by, F.col(of).alias("other"), F.col("weight").alias("other_weight"))
    # The rows lie compressed on disk, so their size there doesn't tell whether they fit in a broadcast.
    return rows.hint("merge").join(others, ["shop", by]).groupBy("shop", of, "other").agg(F.sum(weight).alias("weight"))


def customer_suggestions(merged_with_customer: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products of the shop that suit each customer best among those the customer hasn't bought.

    Two products are as alike as the customers who bought both are many, over
    the root of the product of the customers of each. A product's score is the
    sum of its likeness to all that the customer bought, to six places; ties go to the first
    name. Products without a common customer score nothing and are left out.

    The scores are a product of three matrices: customers by products, products
    by customers, customers by products. Either two can be multiplied first,
    which gives a row for each two products that share a customer, or for each
    two customers that share a product. Each shop takes the way with fewer
    rows: few customers who buy much, or many who buy little. The last product
    is worked out in tiles of bounded size, each of which returns its best
    products, so no row is made for every customer and product.
    """
    lines = by_customer(merged_with_customer.where("qty > 0 AND product IS NOT NULL"))
    bought = stored(by_normal_name(lines.select("shop", "customer", "product").distinct()).distinct(), "bought")

    def counted(name: str) -> DataFrame:
        each = bought.groupBy("shop", name).agg(F.count("*").cast("double").alias("n"))
        return each.groupBy("shop").agg(F.count("*").alias(f"{name}s"), F.sum(F.col("n") * F.col("n")).alias(f"{name}_pairs"))

    # One row for each shop: how many tiles its customers and products need, and which way is shorter.
    shops = counted("customer").join(counted("product"), "shop").select(
        "shop", F.ceil(F.col("customers") / CUSTOMERS_AT_ONCE).alias("rows"), F.ceil(F.col("products") / PRODUCTS_AT_ONCE).alias("columns"),
        (F.col("product_pairs") < F.col("customer_pairs")).alias("by_customers"))
    buyers = bought.groupBy("shop", "product").agg((1 / F.sqrt(F.count("*"))).alias("weight"))
    weighted = stored(bought.join(buyers, ["shop", "product"]).join(shops.select("shop", "by_customers"), "shop"), "bought-weighted")
    few, many = weighted.where("by_customers"), weighted.where("NOT by_customers")
    of_customers = _shared(few, "product", "customer", F.col("weight"))
    of_products = _shared(many, "customer", "product", F.col("weight") * F.col("other_weight"))
    # What leads from a customer to a product: another customer, or a product.
    left = of_customers.select("shop", "customer", F.col("other").alias("via"), "weight").unionByName(
        many.select("shop", "customer", F.col("product").alias("via"), F.lit(1.0).alias("weight")))
    right = few.select("shop", F.col("customer").alias("via"), "product", "weight").unionByName(
        of_products.select("shop", F.col("product").alias("via"), F.col("other").alias("product"), "weight"))

    every = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))
    left = left.join(shops, "shop").select("shop", "customer", "via", "weight", "by_customers", F.pmod(F.xxhash64("customer"), "rows").alias("row"),
                                           every("columns").alias("column"))
    # The aliases keep the columns of the two sides apart.
    right = right.join(shops, "shop").select(F.col("shop").alias("shop"), F.col("via").alias("via"), F.col("product").alias("product"),
                                             F.col("weight").alias("weight"), every("rows").alias("row"), F.pmod(F.xxhash64("product"), "columns").alias("column"))
    tile = ["shop", "row", "column"]
    best = left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInPandas(
        lambda a, b: _scores(a, b, k), "shop string, customer string, product string, score double")
    return top_k(best, ["shop", "customer"], [F.desc("score"), F.asc("product")], k).select("shop", "customer", "rank", "product", "score")


def _scores(left: pd.DataFrame, right: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best products of one tile for each of its customers."""
    columns = ["shop", "customer", "product", "score"]
    if left.empty or right.empty:
        return pd.DataFrame([], columns=columns)
    # By code point, as the order of ties.
    customers, products, via = (pd.Index(sorted(set(names))) for names in (left["customer"], right["product"], right["via"]))
    row, column = customers.get_indexer(left["customer"]), products.get_indexer(right["product"])
    row_via, column_via = via.get_indexer(left["via"]), via.get_indexer(right["via"])
    score = np.zeros((len(customers), len(products)))
    for start in range(0, len(via), VIA_AT_ONCE):
        size = min(VIA_AT_ONCE, len(via) - start)
        a, b = np.zeros((len(customers), size)), np.zeros((size, len(products)))
        here, there = (row_via >= start) & (row_via < start + size), (column_via >= start) & (column_via < start + size)
        a[row[here], row_via[here] - start] = left["weight"][here]
        b[column_via[there] - start, column[there]] = right["weight"][there]
        score += a @ b
    score = np.round(score, 6)
    # What the customer has bought already.
    if left["by_customers"].iloc[0]:
        owner, owned = customers.get_indexer(right["via"]), column
    else:
        owner, owned = row, products.get_indexer(left["via"])
    real = (owner >= 0) & (owned >= 0)
    score[owner[real], owned[real]] = 0
    best = np.argsort(-score, axis=1, kind="stable")[:, :k]
    found = [(customers[i], products[at], score[i, at]) for i, places in enumerate(best) for at in places if score[i, at] > 0]
    return pd.DataFrame(found, columns=columns[1:]).assign(shop=left["shop"].iloc[0])[columns]
