"""Tests for fraud ring detection."""

import random

from fraudlens.operators.rings import find_rings
from fraudlens.schema import HISTORY_SCHEMA
from fraudlens.session import records_to_dataframe
from tests.support import payment, rows


def fraud_payment(account, key, label=1):
    return payment(0, account_id=account, pay_key=key, is_fraude=label)


def brute_force_rings(edges):
    rings = []
    for account, key in edges:
        connected = [ring for ring in rings if account in ring[0] or key in ring[1]]
        rings = [ring for ring in rings if ring not in connected]
        accounts = {account}.union(*(ring[0] for ring in connected))
        keys = {key}.union(*(ring[1] for ring in connected))
        rings.append((accounts, keys, 1 + sum(ring[2] for ring in connected)))
    return sorted(
        (account, min(accounts), len(accounts), len(keys), payment_count)
        for accounts, keys, payment_count in rings
        for account in accounts
    )


def test_rings_in_chain_star_and_random_graphs_match_brute_force(spark):
    rng = random.Random(9)
    edges = [(n + step, f"chain{n}") for n in range(500) for step in (0, 1)]
    edges += [(1_000 + n, "star") for n in range(300)] * 2
    edges += [(-rng.randrange(1, 400), f"k{rng.randrange(400)}") for _ in range(450)]
    history = records_to_dataframe(
        spark, [fraud_payment(*edge) for edge in edges], HISTORY_SCHEMA
    )
    assert rows(find_rings(history)) == brute_force_rings(edges)


def test_only_fraud_payments_to_identical_key_link_accounts(spark):
    payments = [
        fraud_payment(1, "a"),
        fraud_payment(2, "A"),
        fraud_payment(3, "a "),
        fraud_payment(2, "a", label=0),
        fraud_payment(None, "a"),
    ]
    payments += [
        fraud_payment(account, key) for account in (1, 2, 4) for key in ("", None)
    ]
    rings = find_rings(records_to_dataframe(spark, payments, HISTORY_SCHEMA))
    assert rows(rings) == [(1, 1, 1, 1, 1), (2, 2, 1, 1, 1), (3, 3, 1, 1, 1)]
