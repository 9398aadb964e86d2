"""Exact money arithmetic on order lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# a line's net keeps four decimals: cents times a two-decimal discount factor
NET_TYPE = "decimal(20,4)"
TOTAL_TYPE = "decimal(28,4)"


def line_net(quantity: Column, unit_price: Column, discount_pct: Column) -> Column:
    """quantity * unit_price * (1 - discount_pct), exact."""
    return (quantity.cast("decimal(10,0)") * unit_price * (F.lit(1) - discount_pct)).cast(NET_TYPE)


def lines_total(lines: Column) -> Column:
    """Sum of the nets of an array of order lines, null lines and null nets skipped.

    Runs as a higher-order function inside the row, so an order's lines are
    never exploded to total them.  Null when no line has a net.
    """
    nets = F.filter(F.transform(lines, lambda l: line_net(l["quantity"], l["unit_price"], l["discount_pct"])),
                    lambda n: n.isNotNull())
    total = F.aggregate(nets, F.lit(0).cast(NET_TYPE), lambda acc, n: (acc + n).cast(NET_TYPE))
    return F.when(F.size(nets) > 0, total)


def lines_units(lines: Column) -> Column:
    """Sum of the quantities of an array of order lines; null when none is known."""
    qs = F.filter(F.transform(lines, lambda l: l["quantity"].cast("bigint")), lambda q: q.isNotNull())
    return F.when(F.size(qs) > 0, F.aggregate(qs, F.lit(0).cast("bigint"), lambda acc, q: acc + q))
