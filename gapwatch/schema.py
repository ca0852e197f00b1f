"""Column lists shared by the report and the jobs built around it."""

from __future__ import annotations

# The raw service-order table, in stored order.
RAW_ORDER_COLUMNS = [
    "customer_id", "item_suffix", "order_agreement_suffix", "service_unit", "order_id",
    "plan_code", "plan_purchase_date", "plan_start_date", "plan_expiry_date",
    "origin_party_id", "combined_party_id", "merchandise_code", "call_type", "origin_code",
    "created_date", "created_unit", "created_by", "status_code", "status_date",
    "provider_code", "item_model_no", "item_serial_no", "brand", "scheduled_date",
    "loaded_at", "remarks",
]

# Renames applied when the report projects an order row.
ORDER_RENAMES = {"item_model_no": "model_no", "item_serial_no": "serial_no"}

# The 24 order columns of the report, in output order (after the renames).
ORDER_COLUMNS = [ORDER_RENAMES.get(c, c) for c in RAW_ORDER_COLUMNS if c not in ("loaded_at", "remarks")]

# The five columns appended by the product-contract pairing and the customer fill.
CONTRACT_COLUMNS = [
    "product_contract_id", "product_start_date", "product_end_date",
    "contract_customer_id", "min_agreement_suffix",
]

REPORT_COLUMNS = ORDER_COLUMNS + CONTRACT_COLUMNS

REPORT_SCHEMA = (
    "customer_id bigint, item_suffix int, order_agreement_suffix int, service_unit string, order_id bigint, "
    "plan_code string, plan_purchase_date date, plan_start_date date, plan_expiry_date date, "
    "origin_party_id string, combined_party_id string, merchandise_code string, call_type string, "
    "origin_code string, created_date date, created_unit string, created_by string, status_code string, "
    "status_date date, provider_code string, model_no string, serial_no string, brand string, "
    "scheduled_date date, product_contract_id bigint, product_start_date date, product_end_date date, "
    "contract_customer_id bigint, min_agreement_suffix int"
)

PRODUCT_CONTRACT_COLUMNS = ["customer_id", "item_suffix", "contract_id", "start_date", "end_date"]
CUSTOMER_CONTRACT_COLUMNS = ["customer_id", "agreement_suffix", "start_date", "end_date"]

DEFAULT_TOKEN = "VALMERE"
