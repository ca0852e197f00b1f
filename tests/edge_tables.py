"""Small hand-built order and contract tables covering the report's edge cases.

Partner token "acme", run date 2024-03-02, so the report day is 2024-03-01.
Case n is one order with order_id = customer_id = n, item 1, call type
"ACME", created 2024-03-01, unless its builder says otherwise.
"""

from __future__ import annotations

import datetime as dt

from gapwatch.schema import RAW_ORDER_COLUMNS

D = dt.date
YEAR = (D(2024, 1, 1), D(2024, 12, 31))

ORDER_SCHEMA = (
    "customer_id bigint, item_suffix int, order_agreement_suffix int, service_unit string, order_id bigint, "
    "plan_code string, plan_purchase_date date, plan_start_date date, plan_expiry_date date, "
    "origin_party_id string, combined_party_id string, merchandise_code string, call_type string, "
    "origin_code string, created_date date, created_unit string, created_by string, status_code string, "
    "status_date date, provider_code string, item_model_no string, item_serial_no string, brand string, "
    "scheduled_date date, loaded_at timestamp, remarks string"
)
PC_SCHEMA = "customer_id bigint, item_suffix int, contract_id bigint, start_date date, end_date date"
CC_SCHEMA = "customer_id bigint, agreement_suffix int, start_date date, end_date date"


def order(n, customer=..., item=1, call_type="ACME", created=D(2024, 3, 1), **extra):
    row = dict.fromkeys(RAW_ORDER_COLUMNS)
    row.update(customer_id=n if customer is ... else customer, item_suffix=item, order_id=n,
               call_type=call_type, created_date=created,
               loaded_at=dt.datetime(created.year, created.month, created.day, 12, 0))
    row.update(extra)
    return tuple(row[c] for c in RAW_ORDER_COLUMNS)


def edge_case_tables():
    """Orders, product contracts and customer contracts of the 18 cases."""
    orders, pcs, ccs = [], [], []
    # 1: covered by a product contract all year.
    orders.append(order(1)); pcs.append((1, 1, 101, *YEAR)); ccs.append((1, 1, *YEAR))
    # 2: call type mentions the token inside other text; no contracts.
    orders.append(order(2, call_type="x-acme-y"))
    # 3, 4: contract starts / ends on the report day (both ends inclusive).
    orders.append(order(3)); pcs.append((3, 1, 103, D(2024, 3, 1), D(2024, 12, 31)))
    orders.append(order(4)); pcs.append((4, 1, 104, D(2024, 1, 1), D(2024, 3, 1)))
    # 5: contract and agreement ended the day before.
    orders.append(order(5)); pcs.append((5, 1, 105, D(2024, 1, 1), D(2024, 2, 29)))
    ccs.append((5, 4, D(2024, 1, 1), D(2024, 2, 29)))
    # 6: NULL end date is not open-ended.
    orders.append(order(6)); pcs.append((6, 1, 106, D(2024, 1, 1), None))
    # 7: contract for another item; agreement for one day only.
    orders.append(order(7, item=2)); pcs.append((7, 1, 107, *YEAR)); ccs.append((7, 6, D(2024, 3, 1), D(2024, 3, 1)))
    # 8: several agreements; the lowest in force is 2 (numeric order), suffix 1 starts later.
    orders.append(order(8)); ccs += [(8, 10, *YEAR), (8, 2, *YEAR), (8, 1, D(2024, 3, 2), D(2024, 12, 31))]
    # 9: the same row delivered twice.
    orders += [order(9), order(9)]
    # 10: NULL customer everywhere never matches.
    orders.append(order(10, customer=None)); pcs.append((None, 1, 110, *YEAR)); ccs.append((None, 9, *YEAR))
    # 11: a matching contract without id reports the order even though another contract covers it.
    orders.append(order(11)); pcs += [(11, 1, None, *YEAR), (11, 1, 111, *YEAR)]
    # 12: agreement in force with a NULL suffix.
    orders.append(order(12)); ccs.append((12, None, *YEAR))
    # 13, 14: other or NULL call type.
    orders.append(order(13, call_type="OTHER")); orders.append(order(14, call_type=None))
    # 15, 16: created on the run date or two days before.
    orders.append(order(15, created=D(2024, 3, 2))); orders.append(order(16, created=D(2024, 2, 29)))
    # 17: NULL item never matches a product contract but still gets the customer fill.
    orders.append(order(17, item=None)); pcs.append((17, None, 117, *YEAR)); ccs.append((17, 3, *YEAR))
    # 18: contract starts the day after.
    orders.append(order(18)); pcs.append((18, 1, 118, D(2024, 3, 2), D(2024, 12, 31)))
    return orders, pcs, ccs


# Expected report rows as (order_id, contract_customer_id, min_agreement_suffix, product_start, product_end).
EXPECTED = sorted([
    (2, None, None, None, None),
    (5, None, None, None, None),
    (6, None, None, None, None),
    (7, 7, 6, None, None),
    (8, 8, 2, None, None),
    (9, None, None, None, None),
    (10, None, None, None, None),
    (11, None, None, D(2024, 1, 1), D(2024, 12, 31)),
    (12, 12, None, None, None),
    (17, 17, 3, None, None),
    (18, None, None, None, None),
], key=repr)


def frames(spark):
    orders, pcs, ccs = edge_case_tables()
    return (spark.createDataFrame(orders, ORDER_SCHEMA), spark.createDataFrame(pcs, PC_SCHEMA),
            spark.createDataFrame(ccs, CC_SCHEMA))
