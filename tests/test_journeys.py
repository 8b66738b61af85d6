"""Removal effects and shared credit against plain-Python versions, over made-up clicks and orders."""

import random
from collections import Counter, defaultdict

import pytest

from clickcredit.operators import journeys

START = 1_714_500_000


@pytest.fixture(scope="module")
def visits(spark):
    rng = random.Random(8)
    when = lambda: START + rng.choice([rng.randrange(600), rng.randrange(86400), rng.randrange(45 * 86400)])
    touches = {(rng.choice("12"), rng.choice("uuvw"), when(), rng.choice(["a", "b", "c", None]), f"i{k}", rng.choice(["", "r", None])) for k in range(160)}
    touches |= {(a, u, t, "d", "twin", None) for a, u, t, *_ in list(touches)[:20]}
    orders = {(rng.choice("123"), rng.choice("uuvw"), when()): rng.randrange(1, 4) for _ in range(40)}
    orders |= {(a, u, t): 1 for a, u, t, *_ in list(touches)[:5]}
    touch_rows = spark.createDataFrame(sorted(touches, key=str), "adid string, uid string, t long, source string, iid string, ref string")
    return touches, orders, touch_rows, spark.createDataFrame([(*k, n) for k, n in orders.items()], "adid string, uid string, t long, n long")


def journeys_of(touches, orders):
    """States of every journey, per advertiser."""
    out = defaultdict(list)
    for adid, uid in {t[:2] for t in touches}:
        mine = sorted((t[2:] for t in touches if t[:2] == (adid, uid)), key=lambda t: (t[0], t[2], t[3] is not None, t[3] or ""))
        begin = float("-inf")
        for end in [*sorted(t for a, u, t in orders if (a, u) == (adid, uid)), None]:
            path = [t[1] for t in mine if t[0] >= begin and (end is None or t[0] < end)]
            if path:
                out[adid].append(["start", *path, "none" if end is None else "order"])
            begin = end
    return out


def chance_of_order(moves, without=None):
    """By letting the chain run; the removed source leads nowhere."""
    at, done = {"start": 1.0}, 0.0
    for _ in range(4000):
        new = defaultdict(float)
        for state, p in at.items():
            total = sum(moves[state].values())
            for to, n in moves[state].items():
                if to == "order":
                    done += p * n / total
                elif to not in ("none", without):
                    new[to] += p * n / total
        at = new
    return done


def test_removal_effects_equal_running_the_chain(visits):
    touches, orders, touch_rows, order_rows = visits
    got = {(r["adid"], r["source"]): (r["effect"], r["credit"]) for r in journeys.removal_effects(journeys.journey_moves(order_rows, touch_rows)).collect()}
    want = {}
    for adid, paths in journeys_of(touches, orders).items():
        moves = defaultdict(Counter)
        for path in paths:
            for a, b in zip(path, path[1:]):
                # A null source must not be taken for no source removed.
                moves[a or "null"][b or "null"] += 1
        n_orders = sum(path[-1] == "order" for path in paths)
        if n_orders:
            overall = chance_of_order(moves)
            effects = {s: 1 - chance_of_order(moves, s) / overall for s in moves if s != "start"}
            for s, effect in effects.items():
                want[adid, None if s == "null" else s] = (effect, n_orders * effect / sum(effects.values()))
    assert set(got) == set(want) and len(want) >= 8
    for key in want:
        assert got[key] == pytest.approx(want[key], abs=1e-6), key


def test_models_share_out_every_order_with_a_path(visits):
    touches, orders, touch_rows, order_rows = visits
    want = defaultdict(lambda: [0.0, 0.0, 0.0])
    n_orders = Counter()
    for (adid, uid, t), n in orders.items():
        path = [x for x in touches if x[:2] == (adid, uid) and x[2] < t and t // 86400 - x[2] // 86400 <= 30]
        n_orders[adid] += n * bool(path)
        for i, chosen in enumerate((max, min, None)):
            place = chosen(x[2] for x in path) if chosen and path else None
            share = [x for x in path if place in (None, x[2])]
            for x in path:
                want[adid, x[3]][i] += n / len(share) if x in share else 0
    got = {(r[0], r[1]): list(r)[2:] for r in journeys.compare_models(order_rows, touch_rows).collect()}
    assert set(got) == set(want)
    for key in want:
        assert got[key] == pytest.approx(want[key], abs=1e-9), key
    for adid in "12":
        for model in range(3):
            assert sum(v[model] for (a, _), v in got.items() if a == adid) == pytest.approx(n_orders[adid])


def test_no_orders_or_no_touches_give_no_rows(visits):
    _, _, touches, orders = visits
    for o, t in ((orders.limit(0), touches), (orders, touches.limit(0))):
        assert journeys.compare_models(o, t).count() == 0
        assert journeys.removal_effects(journeys.journey_moves(o, t)).count() == 0
