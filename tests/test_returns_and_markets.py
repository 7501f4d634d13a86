"""Returned units, offers and the comparison of two groups against plain computations."""

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from patronage.operators.group_survival import compare_two_groups
from patronage.operators.movement import customer_movement
from patronage.operators.offers import product_matches, product_offers
from patronage.operators.returns import net_order_values
from patronage.plans import reports
from patronage.sources.tables import INVOICE_LINES_SCHEMA, invoice_lines
from tests.conftest import sf_dir

CUTOFF = dt.datetime(2021, 9, 30)


def net_values_one_by_one(lines):
    """Each return walks back through the sales before it."""
    known = [r for r in lines if r.customer_id is not None and r.invoice_date is not None and r.invoice_date <= CUTOFF and r.quantity is not None]
    sales, orders = defaultdict(list), defaultdict(lambda: [Decimal(0), 0, Decimal(0)])
    for r in known:
        if not r.invoice_no.startswith("C") and r.quantity > 0 and r.unit_price is not None and r.unit_price > 0:
            sales[r.customer_id, r.stock_code].append([r.invoice_date, r.invoice_no, r.unit_price, r.quantity])
            orders[r.customer_id, r.invoice_no][0] += r.quantity * r.unit_price
    for found in sales.values():
        found.sort(reverse=True)
    for r in sorted((r for r in known if r.quantity < 0), key=lambda r: r.invoice_date):
        units = -r.quantity
        for sale in sales.get((r.customer_id, r.stock_code), []):
            if sale[0] <= r.invoice_date:
                taken = min(units, sale[3])
                sale[3] -= taken
                units -= taken
                orders[r.customer_id, sale[1]][1] += taken
                orders[r.customer_id, sale[1]][2] += taken * sale[2]
    return {key: (gross, units, value, gross - value) for key, (gross, units, value) in orders.items()}


def _line(invoice, code, quantity, day, price, customer=1):
    when = None if day is None else dt.datetime(2021, 1, 1) + dt.timedelta(days=day)
    return (invoice, code, None, quantity, when, None if price is None else Decimal(price), customer, "France", dt.datetime(2022, 1, 1))


def _net(lines):
    return {(r.customer_id, r.invoice_no): tuple(r)[2:] for r in net_order_values(lines, CUTOFF).collect()}


def test_net_values_of_random_returns(spark):
    draw = random.Random(3)
    rows = [_line(f"i{draw.randrange(60)}", draw.choice("ab"), draw.randint(1, 9), draw.randrange(40), draw.choice(["1.5", "2"]), draw.choice([1, 2])) for _ in range(300)]
    rows += [_line(f"C{i}", draw.choice("ab"), -draw.randint(1, 40), draw.randrange(45), draw.choice(["0", "2", None]), draw.choice([1, 2])) for i in range(60)]
    rows += [_line("C1", "a", -5, None, "1"), _line("C2", "a", -5, 1, "1", None), _line("C3", "new", -5, 1, "1"), _line("i1", "a", None, 1, "1")]
    lines = spark.createDataFrame(rows + rows[:20], INVOICE_LINES_SCHEMA).repartition(5)
    assert _net(lines) == net_values_one_by_one(lines.collect())
    assert _net(lines.limit(0)) == {}


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_net_values_of_the_invoice_lines(spark, sf):
    lines = invoice_lines(spark, sf_dir(sf))
    got = {(r.customer_id, r.invoice_no): tuple(r)[2:] for r in reports.net_order_values(spark, sf_dir(sf)).collect()}
    assert got == net_values_one_by_one(lines.collect())
    assert any(units for _, units, _, _ in got.values())


def _log_rank(rows):
    first = [(t, e) for t, e, g in rows if g]
    expected = variance = 0.0
    for t in {t for t, e, _ in rows if e}:
        n, h = sum(u >= t for u, _, _ in rows), sum(u >= t for u, _ in first)
        d = sum(u == t and e for u, e, _ in rows)
        expected += d * h / n
        if n > 1:
            variance += d * h * (n - h) * (n - d) / (n * n * (n - 1))
    return expected, (sum(e for _, e in first) - expected) ** 2 / variance


def test_two_groups_by_log_rank(spark):
    draw = random.Random(8)
    rows = [(float(draw.randint(1, 30) + 10 * g), draw.randrange(2), bool(g)) for g in (0, 1) for _ in range(60)]
    table = spark.createDataFrame(rows, "duration double, event int, home boolean")
    home, abroad = compare_two_groups(table, table.home, ("home", "abroad"), "market").collect()
    expected, chi_square = _log_rank(rows)
    assert home.expected_churned == pytest.approx(expected) and home.chi_square == pytest.approx(chi_square)
    assert home.expected_churned + abroad.expected_churned == pytest.approx(home.churned_customers + abroad.churned_customers)
    assert abroad.p_value == pytest.approx(math.erfc(math.sqrt(chi_square / 2)))


def test_medians_of_two_groups(spark):
    rows = [(10.0, 1, True), (20.0, 1, True), (30.0, 0, True), (40.0, 0, True), (5.0, 1, False), (50.0, 0, False), (60.0, 0, False)]
    table = spark.createDataFrame(rows, "duration double, event int, home boolean")
    got = {r.group: r for r in compare_two_groups(table, table.home, ("home", "abroad")).collect()}
    assert got["home"].median_lifetime == 20.0 and got["abroad"].median_lifetime is None
    alone = compare_two_groups(table.where("home"), table.home, ("home", "abroad")).collect()
    assert [(r.group, r.customers, r.chi_square, r.p_value) for r in alone] == [("home", 4, None, None)]
    assert compare_two_groups(table.limit(0), table.home, ("home", "abroad")).count() == 0


def test_offers_don_t_depend_on_the_blocks(spark):
    draw = random.Random(2)
    rows = [(c, f"{int(draw.expovariate(0.1)) % 40}") for c in range(80) for _ in range(draw.randint(1, 9))] + [(1, "SHIP"), (500, "only")]
    usable = spark.createDataFrame(rows, "customer_id long, stock_code string")
    whole = product_offers(usable, usable).collect()
    parts = product_offers(usable, usable, customers_per_task=7, matches_per_task=100).collect()
    assert sorted(whole) == sorted(parts) and len(whole) > 300
    owned = set(rows)
    assert not any((r.customer_id, r.stock_code) in owned for r in whole)
    assert product_offers(usable.limit(0), usable).count() == 0


def test_months_of_one_customer_balance(spark):
    rows = [_line("a", "x", 1, 0, "2"), _line("b", "x", 1, 10, "3"), _line("c", "x", 1, 200, "5")]
    months = customer_movement(spark.createDataFrame(rows, INVOICE_LINES_SCHEMA), dt.date(2020, 12, 1), dt.date(2021, 12, 1)).orderBy("month").collect()
    # the first purchase is at midnight of 1 January, which ends December
    assert [r.new_customers for r in months] == [1] + [0] * 12 and months[0].new_revenue == 2 and months[1].kept_revenue == 3
    assert [r.month.month for r in months if r.lapsed_customers] == [4, 10] and [r.month.month for r in months if r.returned_customers] == [7]
    assert all(r.active_at_end == r.active_at_start + r.new_customers + r.returned_customers - r.lapsed_customers for r in months)


def test_common_buyers_are_counted_in_few_rows(spark):
    """However many customers there are, a task hands on one row per pair; tiles don't change the counts."""
    baskets = spark.range(300).selectExpr("id customer_id", "array(0, 1, 2 + cast(id % 3 as int)) products")
    products = spark.createDataFrame([(0, 300), (1, 300), (2, 100), (3, 100), (4, 100)], "number int, buyers long")
    for tile in (2, 3, 8):
        found = {(r.bought, r.offered): round(r.match, 9) for r in product_matches(baskets, products, tile).collect()}
        assert len(found) == 14 and found[0, 1] == found[1, 0] == 1.0 and found[4, 0] == round(100 / (300 * 100) ** 0.5, 9)
