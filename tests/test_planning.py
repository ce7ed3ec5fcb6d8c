"""Drivers, bundles, stock levels and the sales warehouse on small rows with known answers."""

import datetime as dt
import math
import random
from itertools import combinations

from orderlens.operators.baskets import product_bundles
from orderlens.operators.drivers import cancellation_drivers, revenue_change_drivers
from orderlens.operators.stock import stock_plan
from orderlens.operators.warehouse import read_warehouse_table, write_sales_warehouse
from orderlens.plans.common import cleaned_lines


def test_bundles_do_not_depend_on_how_large_orders_are_shared(spark):
    """One order holds most products, and one product is in a third of all orders."""
    rng = random.Random(4)
    orders = {f"o{i}": {f"p{rng.randrange(30):02d}" for _ in range(rng.randrange(1, 4))} | ({"p00"} if i % 3 == 0 else set()) for i in range(60)}
    orders["large"] = {f"p{i:02d}" for i in range(25)}
    rows = [(order, sku, "DELIVERED") for order, skus in orders.items() for sku in skus] * 2
    rows += [("o1", "p99", "CANCELLED"), ("o2", None, "DELIVERED"), (None, "p01", "DELIVERED")]
    lines = spark.createDataFrame(rows, "order_id string, sku string, status_group string")
    having = {sku: {order for order, skus in orders.items() if sku in skus} for sku in set().union(*orders.values())}
    expected = {(a, b): len(having[a] & having[b]) for a, b in combinations(sorted(having), 2) if having[a] & having[b]}
    for share in (4, 1_000):
        found = product_bundles(lines, products_per_share=share).collect()
        assert {(r.sku_a, r.sku_b): r.shared_orders for r in found} == expected and len(found) == len(expected)
        for r in found:
            assert math.isclose(r.lift, r.shared_orders * len(orders) / len(having[r.sku_a]) / len(having[r.sku_b]))
            assert math.isclose(r.confidence_a_b, 100 * r.shared_orders / len(having[r.sku_a]))
    assert product_bundles(lines.limit(0)).count() == 0


def test_a_pair_is_a_driver_only_for_what_it_adds(spark):
    """Express lines of kurtas are cancelled; neither all express lines nor all kurtas are."""
    rows = [(service, category, "CANCELLED" if i % 20 == 0 or (service, category) == ("EXPRESS", "KURTA") and i % 2 else "DELIVERED")
            for service in ("EXPRESS", "STANDARD") for category in ("KURTA", "SET", None) for i in range(100)]
    lines = spark.createDataFrame(rows, "ship_service_level string, category string, status_group string")
    found = {(r.value_1, r.value_2): r for r in cancellation_drivers(lines, ("ship_service_level", "category")).collect()}
    assert len(found) == 2 + 3 + 6
    assert found["EXPRESS", "KURTA"].driver and found["EXPRESS", "KURTA"].cancelled_lines == 55
    assert not found["EXPRESS", "SET"].driver and not found["STANDARD", "KURTA"].driver
    assert found["EXPRESS", "KURTA"].base_rate == max(found["EXPRESS", None].cancellation_rate, found["KURTA", None].cancellation_rate)
    assert math.isclose(found["UNKNOWN", None].base_rate, 100 * 80 / 600)
    assert cancellation_drivers(lines.limit(0), ("ship_service_level", "category")).count() == 0


def test_causes_add_up_to_the_change(spark):
    rows = [("A", "x", "2022-01-03", 2, 20.0), ("A", "x", "2022-02-03", 3, 36.0), ("A", "old", "2022-01-09", 1, 7.0), ("A", "new", "2022-02-09", 1, 5.0)]
    rows += [("B", "x", "2022-01-03", 1, 4.0), ("A", "x", "2022-04-01", 1, 10.0), ("A", "x", "1970-01-01", 1, 99.0), ("A", "x", None, 1, 99.0)]
    rows = [(c, s, d and dt.date.fromisoformat(d), q, a, "DELIVERED") for c, s, d, q, a in rows]
    lines = spark.createDataFrame(rows, "category string, sku string, order_date date, qty long, amount double, status_group string")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in revenue_change_drivers(lines).collect()}
    assert found == {
        ("2022-02", "A"): (41.0, 27.0, 10.0, 6.0, 5.0, -7.0),
        ("2022-02", "B"): (0.0, 4.0, 0.0, 0.0, 0.0, -4.0),
        ("2022-03", "A"): (0.0, 41.0, 0.0, 0.0, 0.0, -41.0),
        ("2022-04", "A"): (10.0, 0.0, 0.0, 0.0, 10.0, 0.0),
    }
    assert revenue_change_drivers(lines.limit(0)).count() == 0


def test_stock_covers_the_windows_it_should(spark):
    rng = random.Random(5)
    first, days = dt.date(2021, 11, 20), 420
    sales = [(rng.choice("abbb"), rng.choice([0, days - 1, *range(days)]), rng.randrange(1, 9)) for _ in range(150)] + [("a", 0, 1), ("b", days - 1, 2)]
    rows = [(sku, first + dt.timedelta(day), "SHIPPED", qty) for sku, day, qty in sales] + [("c", first, "CANCELLED", 50), ("a", None, "SHIPPED", 50)]
    lines = spark.createDataFrame(rows, "sku string, order_date date, status_group string, qty long")
    for lead, service in ((14, 95), (1, 50), (30, 100)):
        demand: dict = {}
        for sku in "ab":
            for start in range(days - lead + 1):
                units = sum(qty for s, day, qty in sales if s == sku and start <= day < start + lead)
                demand.setdefault((sku, (first + dt.timedelta(start)).month), []).append(units)
        expected = {}
        for key, units in demand.items():
            level = next(x for x in range(max(units) + 1) if 100 * sum(u <= x for u in units) >= service * len(units))
            expected[key] = (sum(units) / len(units), max(units), level)
        found = {(r.sku, r.month): (r.mean_units, r.peak_units, r.stock_level) for r in stock_plan(lines, lead, service).collect()}
        assert found == expected
    assert stock_plan(lines, days + 1).count() == 0 == stock_plan(lines.limit(0)).count()


def test_every_line_has_one_order_and_one_product(spark, odd_dir, tmp_path):
    lines = cleaned_lines(spark, odd_dir)
    write_sales_warehouse(lines, str(tmp_path / "warehouse"))
    orders, products, kept = (read_warehouse_table(spark, str(tmp_path / "warehouse"), name) for name in ("orders", "products", "lines"))
    assert kept.count() == lines.select("line_index").distinct().count() == kept.select("line_index").distinct().count()
    assert kept.join(orders.select("order_id"), "order_id").join(products, "sku").count() == kept.count()
    assert products.count() == products.select("sku").distinct().count()
    write_sales_warehouse(lines.limit(0), str(tmp_path / "empty"))
    assert read_warehouse_table(spark, str(tmp_path / "empty"), "orders").count() == 0


def test_gaps_are_closed_by_the_other_lines(spark, tmp_path):
    """Line 3 was exported twice; only its later version counts."""
    day = dt.date(2022, 5, 1)
    unknown = dt.date(1970, 1, 1)
    rows = [(1, 1, unknown, None, "UNKNOWN"), (2, 1, day, 10, "PUNE"), (3, 1, day, 9, "DELHI"), (3, 2, day, 10, "AGRA"), (4, 1, unknown, 9, "PUNE"), (5, 1, day, 9, "AGRA")]
    rows = [("o", "s", i, dt.datetime(2022, 6, version), date, customer, city, "DELIVERED", 2, 5.0, *["UNKNOWN"] * 6) for i, version, date, customer, city in rows]
    names = "sales_channel string, fulfilment string, ship_service_level string, ship_state string, category string, size string"
    lines = spark.createDataFrame(
        rows,
        "order_id string, sku string, line_index long, exported_at timestamp, order_date date, customer_id long, ship_city string, "
        f"status_group string, qty long, amount double, {names}",
    )
    write_sales_warehouse(lines, str(tmp_path / "warehouse"))
    (order,) = read_warehouse_table(spark, str(tmp_path / "warehouse"), "orders").collect()
    assert (order.order_date, order.customer_id, order.ship_city, order.ship_state) == (day, 9, "AGRA", None)
    assert (order.lines, order.units, order.delivered_lines, order.delivered_revenue) == (5, 10, 5, 25.0)
