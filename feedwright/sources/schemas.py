"""Declared schemas of the source tables: column names and types, in order.

Explicit schemas avoid a Parquet footer scan on each read and keep columns added upstream out of the feeds.
"""

# Measures on a point-of-sale (POS) line item. Each has an amount and a quantity column.
POS_MEASURES = (
    "sales",
    "return",
    "discount",
    "discount_return",
    "clearance",
    "clearance_return",
    "pos_coupon",
)

SCHEMAS: dict[str, dict[str, str]] = {
    "cdm_customer": {
        "customer_eid": "bigint",
        "person_id": "string",
        "loyalty_nbr": "bigint",
        "profile_complete_flag": "boolean",
        "enrollment_country": "string",
        "registration_channel": "string",
        "member_descriptor": "string",
        "update_dt_tm": "timestamp_ntz",
    },
    "cdm_customer_pet": {
        "customer_eid": "bigint",
        "pet_eid": "bigint",
        "active_flag": "boolean",
        "update_dt_tm": "timestamp_ntz",
    },
    "cdm_pet": {
        "pet_eid": "bigint",
        "pet_name": "string",
        "species": "string",
        "breed_description": "string",
        "gender": "string",
        "color_desc": "string",
        "pet_markings": "string",
        "birth_date": "string",
        "weight": "decimal(6,1)",
        "active_flag": "boolean",
        "species_is_first_party": "boolean",
        "breed_is_aggressive": "boolean",
        "mixed_breed_flag": "boolean",
        "child_flag": "boolean",
        "spayed_neutered_flag": "boolean",
        "adoption_flag": "boolean",
        "do_not_book_flag": "boolean",
        "do_not_book_reason": "string",
        "service_restrictions": "string",
        "medical_conditions": "string",
        "update_dt_tm": "timestamp_ntz",
    },
    "loyalty_member": {
        "internal_member_id": "bigint",
        "enrollment_date": "timestamp_ntz",
        "enrollment_location": "string",
        "standard_update_tstmp": "timestamp_ntz",
        "accounts": "array<struct<member_account_id:string,id_type_external_reference:string>>",
        "rankings": (
            "array<struct<ranking_set:string,ranking_set_level:string,"
            "ranking_set_level_join_date:timestamp_ntz,"
            "ranking_member_descriptor_expiration_date:timestamp_ntz>>"
        ),
    },
    "svcs_appointment": {
        "appointment_id": "string",
        "account_id": "string",
        "work_order_id": "string",
        "appointment_number": "string",
        "status": "string",
        "creation_channel": "string",
        "due_date": "timestamp_ntz",
        "sched_start_time": "timestamp_ntz",
        "created_date": "timestamp_ntz",
        "last_modified_date": "timestamp_ntz",
        "svcs_update_tstmp": "timestamp_ntz",
    },
    "svcs_work_order": {
        "work_order_id": "string",
        "work_order_number": "string",
        "order_id": "string",
        "asset_id": "string",
        "resource_id": "string",
        "redemption_id": "string",
        "cancellation_reason": "string",
        "staff_first_name": "string",
        "staff_last_name": "string",
    },
    "svcs_order": {
        "order_id": "string",
        "order_number": "string",
        "store_number": "string",
        "invoice_id": "string",
        "void_reason": "string",
        "void_date_time": "timestamp_ntz",
    },
    "svcs_order_item": {
        "order_item_id": "string",
        "work_order_id": "string",
        "service_product_id": "string",
        "quantity": "int",
        "unit_price": "decimal(12,3)",
        "total_price": "decimal(12,3)",
        "hard_delete_flag": "boolean",
        "created_date": "timestamp_ntz",
    },
    "svcs_lookup": {
        "record_id": "string",
        "record_type": "string",
        "person_id": "string",
        "pet_eid": "bigint",
        "stock_keeping_unit": "string",
        "resource_name": "string",
        "invoice_number": "string",
        "created_date": "timestamp_ntz",
    },
    "sales_trans_sku": {
        "sales_instance_id": "bigint",
        "day_dt": "date",
        "customer_eid": "bigint",
        "product_id": "bigint",
        "location_id": "bigint",
        "loyalty_redemption_id": "bigint",
        **{
            f"{measure}_{suffix}": dtype
            for measure in POS_MEASURES
            for suffix, dtype in (("amt", "decimal(12,2)"), ("qty", "int"))
        },
        "net_sales_amt": "decimal(12,2)",
        "net_margin_amt": "decimal(12,2)",
        "exch_rate_pct": "decimal(9,6)",
        "load_tstmp": "timestamp_ntz",
        "update_tstmp": "timestamp_ntz",
    },
    "sku_master": {
        "product_id": "bigint",
        "sku_nbr": "string",
        "sku_desc": "string",
        "class_id": "int",
    },
    "site_master": {"location_id": "bigint", "site_nbr": "string"},
    "erasure_request": {"customer_eid": "bigint", "requested_at": "timestamp_ntz"},
}


def get_schema_ddl(table: str) -> str:
    """Return a table's schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table].items())
