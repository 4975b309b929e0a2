"""Orders placed twice, and the product history through several landings."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shopflow import schemas
from shopflow.plans import product_history
from shopflow.plans.repeated_orders import find_repeated_orders
from shopflow.session import work_path

from helpers import rows

START = dt.datetime(2024, 3, 1)


def plain_repeats(orders, items):
    baskets = {}
    for _, order, product, quantity in sorted(set(items), key=repr):
        basket = baskets.setdefault(order, {})
        basket[product] = basket.get(product, 0) + quantity
    last, found = {}, []
    for order, time, customer, _ in sorted(orders, key=lambda o: (o[1] or START, o[0])):
        if customer is None or time is None or order not in baskets:
            continue
        key = customer, frozenset(baskets[order].items())
        if key in last and time - last[key][0] <= dt.timedelta(hours=24):
            found.append((order, customer, time, last[key][1]))
        last[key] = time, order
    return sorted(found)


def test_repeated_orders_equal_a_plain_search(spark):
    rng = random.Random(1)
    orders = [(n, rng.choice([None] + [START + dt.timedelta(hours=rng.choice([0, 1, 12, 24, 25]) +
                                                           24 * rng.randrange(4))] * 20),
               rng.choice([1, 1, 2, None]), "NEW") for n in range(120)]
    items = []
    for n in range(115):
        for _ in range(rng.choice([1, 1, 2])):
            items.append((len(items), n, rng.choice([None, 0, 1]), rng.choice([0, 1, 1])))
    items += items[:40]  # lines that were delivered twice
    frame = spark.createDataFrame(items, "order_item_id long, order_id long, product_id long, quantity int")
    got = find_repeated_orders(spark.createDataFrame(orders, schemas.ORDERS), frame)
    want = plain_repeats(orders, items)
    assert len(want) > 20 and sorted(map(tuple, got.collect())) == want


def plain_history(products, lines):
    found = [(p, 1, v, None, None) for p, v in products.items()]
    current = dict(products)
    count = dict.fromkeys(products, 1)
    for file, number, _, product, values in sorted(lines):
        if current.get(product) != values:
            current[product], count[product] = values, count.get(product, 0) + 1
            found.append((product, count[product], values, file, number))
    return sorted(((*f, f[1] == count[f[0]]) for f in found), key=repr)


@pytest.mark.parametrize("seed", [0, 1])
def test_landings_add_versions_in_any_order_and_only_once(spark, seed):
    rng = random.Random(seed)
    products = {p: (1, "Shoe", "5.00", None) for p in range(6)}
    lines = [(f"landing/{batch}/products.csv", number, 100 * batch + number, rng.randrange(9),
              (1, rng.choice(["Shoe", "Boot"]), rng.choice(["5.00", "6.00"]), None))
             for batch in range(3) for number in range(25)]
    catalog = spark.createDataFrame([(p, *v[:2], v[2], v[3]) for p, v in products.items()],
                                    "product_id long, category_id long, product_name string, "
                                    "price string, image_url string").withColumn(
        "price", F.col("price").cast("decimal(18,2)"))
    landing = spark.createDataFrame(
        [(i, file, n, f"{p},{v[0]},{v[1]},{v[2]},") for file, n, i, p, v in lines],
        "line_id long, file_name string, line_no long, value string").cache()
    root = work_path(spark, "history-test")
    product_history.start_product_history(catalog, f"{root}/t", 3)
    earlier = None
    for batch in ([0, 1, 1, 2], [2, 0, 0, 1])[seed]:
        product_history.add_landed_products(
            spark, landing.where(F.col("file_name").contains(f"/{batch}/")), f"{root}/t", 3,
            f"{root}/s")
        now = {tuple(r)[:-1] for r in product_history.read_product_history(spark, f"{root}/t").collect()}
        assert seed or earlier is None or earlier <= now
        earlier = now
    got = product_history.read_product_history(spark, f"{root}/t").collect()
    assert sorted(((r.product_id, r.version, (r.category_id, r.product_name, str(r.price), r.image_url),
                    r.since_file, r.since_line, r.is_current) for r in got), key=repr) == plain_history(
        products, lines)
    landing.unpersist()
