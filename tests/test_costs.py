"""Payments against claims, plan costs, suggested types and similar names, over rows made up here."""

import random
from datetime import date
from decimal import Decimal
from loadbay.plans.costs import monthly_plan_costs, payment_differences
from loadbay.plans.providers import similar_groups


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_payment_differences(spark):
    claims = spark.createDataFrame(
        [("even", Decimal(5), 1), ("even", Decimal(5), 1), ("even", Decimal(2), 2), ("short", Decimal(9), 1), ("unpaid", Decimal(3), 1), ("free", None, 1), (None, Decimal(1), 1)],
        "claim_id string, paid_amt_usd decimal(14,2), line int",
    )
    payments = spark.createDataFrame(
        [("p1", "even", "d", Decimal(8), "EFT"), ("p1", "even", "d", Decimal(8), "EFT"), ("p2", "even", "d", Decimal(-1), "EFT"), ("p3", "short", None, Decimal(4), "EFT"),
         ("p3", "short", None, Decimal(4), "EFT"), ("p4", "short", "d", Decimal(5), "Void"), ("p5", "short", "d", Decimal(5), None), ("p6", "short", "d", None, "EFT"),
         ("p7", "unknown", "d", Decimal(1), "EFT"), ("p8", None, "d", Decimal(1), "EFT")],
        "payment_ref string, claim_id string, paid_on string, amount decimal(14,2), method string",
    )
    assert rows(payment_differences(claims, payments)) == sorted([
        ("short", Decimal("9.00"), 2, Decimal("4.00")), ("unpaid", Decimal("3.00"), 0, None), ("unknown", None, 1, Decimal("1.00")),
    ], key=repr)


def test_plan_costs(spark):
    spans = spark.createDataFrame(
        # m1 changes plans within February; m2 has two plans at once, of which the later start counts.
        [("m1", "A", date(2025, 1, 1), date(2026, 2, 10)), ("m1", "B", date(2026, 2, 5), date(2026, 3, 1)), ("m2", "A", date(2026, 1, 1), date(2026, 1, 31)),
         ("m2", "B", date(2025, 12, 1), date(2026, 1, 31)), ("m3", "A", None, date(2026, 1, 31)), (None, "A", date(2026, 1, 1), date(2026, 1, 1))],
        "member_num string, plan_code string, start date, end date",
    )
    costs = spark.createDataFrame(
        [("m1", date(2026, 1, 31), Decimal("10.50"), None), ("m1", date(2026, 1, 2), None, Decimal(2)), ("m2", date(2026, 2, 1), Decimal(7), None),
         ("m1", date(2025, 12, 31), Decimal(99), None), (None, date(2026, 2, 3), None, Decimal(1))],
        "member_num string, day date, medical decimal(14,2), pharmacy decimal(14,2)",
    )
    zero = Decimal("0.00")
    assert rows(monthly_plan_costs(spans, costs, 2026)) == sorted([
        ("A", date(2026, 1, 1), 2, Decimal("10.50"), Decimal("2.00"), 6.25), ("A", date(2026, 2, 1), 1, zero, zero, 0.0),
        ("B", date(2026, 3, 1), 1, zero, zero, 0.0), (None, date(2026, 2, 1), 0, Decimal("7.00"), Decimal("1.00"), None),
    ], key=repr)


def edits(a, b):
    """At most one character inserted, deleted or replaced?"""
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) < 2 and (a[k:] == b[k + 1:] or a[k + 1:] == b[k + 1:])


def test_similar_names_equal_those_of_comparing_all_pairs(spark):
    random.seed(7)
    # Short names over few letters, one outside the basic plane, so that many are one edit apart.
    table = [(i, "".join(random.choices("ab𝒞 ", k=random.randrange(9))), random.choice("xy"), random.choice(["TX", "NY", None])) for i in range(300)]
    table += [(1000, "Acme  Care ", "x", "CA"), (1001, "acme cares", "x", "CA"), (1002, "ACME CARES!", "x", "CA"), (1003, "acme", "x", "CA"), (1004, None, "x", "CA")]
    root = {i: i for i, *_ in table}
    plain = {i: " ".join(name.lower().split()) for i, name, *_ in table if name is not None}
    changed = True
    while changed:
        changed = False
        for i, _, kind, state in table:
            for j, _, other_kind, other_state in table:
                if state and (kind, state) == (other_kind, other_state) and i in plain and j in plain and root[j] < root[i] and edits(plain[i], plain[j]):
                    root[i], changed = root[j], True
    sizes = {r: list(root.values()).count(r) for r in root.values()}
    found = similar_groups(spark.createDataFrame(table, "id long, name string, kind string, state string"), "id", "name", ["kind", "state"])
    assert rows(found) == sorted([(i, r, sizes[r]) for i, r in root.items() if sizes[r] > 1], key=repr)


def test_no_names(spark):
    assert similar_groups(spark.createDataFrame([], "id long, name string, kind string"), "id", "name", ["kind"]).count() == 0
