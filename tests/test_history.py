"""Quote bands and spread regimes against direct computations."""

import datetime as dt
import itertools
import math
from decimal import Decimal

import numpy as np
import pytest

from rateloom.plans import history, intraday


def cheapest(values, penalty):
    """The least total cost over all ways to cut ``values``."""
    def cost(run):
        return float(((run - run.mean())**2).sum()) + penalty
    return min(
        sum(cost(values[a:b]) for a, b in itertools.pairwise([0, *cuts, len(values)]))
        for k in range(len(values)) for cuts in itertools.combinations(range(1, len(values)), k))


@pytest.mark.parametrize("seed", range(30))
def test_best_cuts_equal_trying_all(seed):
    draw = np.random.default_rng(seed)
    values = np.repeat(draw.normal(0, 5, 4), draw.integers(1, 4, 4)) + draw.normal(0, draw.choice([0.1, 1, 3]), 1)
    values = values + draw.normal(0, 1, len(values))
    penalty = 2 * values.var(ddof=1) * math.log(len(values))
    cuts = history.best_cuts(values, penalty)
    assert cuts[0] == 0 and cuts == sorted(set(cuts))
    total = sum(float(((run - run.mean())**2).sum()) + penalty for run in np.split(values, cuts[1:]))
    assert math.isclose(total, cheapest(values, penalty), rel_tol=1e-9)


def test_regimes_per_market(spark):
    day = dt.date(2026, 1, 1)
    levels = {"steps": [10] * 20 + [None] * 3 + [50] * 15, "flat": [7] * 10, "one": [3], "none": [None]}
    rows = [(m, day + dt.timedelta(days=i), None if v is None else Decimal(v))
            for m, values in levels.items() for i, v in enumerate(values)]
    spreads = spark.createDataFrame(rows, "market string, fecha date, spread_arg_pct decimal(20,2)")
    found = history.spread_regimes(spreads.repartition(5)).collect()
    assert sorted((r["market"], r["regime"], (r["first_day"] - day).days, (r["last_day"] - day).days, r["days"], r["media"])
                  for r in found) == [
        ("flat", 1, 0, 9, 10, 7.0), ("one", 1, 0, 0, 1, 3.0),
        ("steps", 1, 0, 19, 20, 10.0), ("steps", 2, 23, 37, 15, 50.0)]


def test_quote_bands_stay_near_exact_quantiles(spark):
    draw = np.random.default_rng(0)
    prices = {None: np.round(draw.lognormal(7, 1, 30_000), 4), "blue": np.array([5.0]), "bolsa": np.array([0, 1, 2, 900.0])}
    rows = [("m", casa, dt.date(2026, 6, 1 + i % 30), Decimal(f"{p:.4f}")) for casa, ps in prices.items() for i, p in enumerate(ps)]
    quotes = spark.createDataFrame(rows, "market string, casa string, fecha_local date, venta decimal(12,4)")
    found = {r["casa"]: r for r in intraday.quote_bands(quotes.repartition(6)).collect()}
    assert set(found) == set(prices)
    for casa, row in found.items():
        values = prices[casa]
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            value = float(row[name])
            assert value in values
            assert (values < value).mean() <= p + 0.005 and (values <= value).mean() >= p - 0.005
        reach = Decimal("1.5") * (row["q3"] - row["q1"])
        assert (row["lower"], row["upper"]) == (row["median"] - reach, row["median"] + reach)
        assert row["outside"] == ((values < float(row["lower"])) | (values > float(row["upper"]))).sum()
        assert row["quotes"] == len(values)
