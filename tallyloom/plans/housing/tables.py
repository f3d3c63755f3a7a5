"""Input tables for property sales, uniquely keyed by ``unique_id``, and their change data capture (CDC) feed."""

from tallyloom.sources.tables import InputTable

SALES = InputTable(
    "housing",
    {
        "unique_id": "bigint",
        "parcel_id": "string",
        "property_address": "string",
        "sale_date": "timestamp_ntz",
        "sale_price": "double",
        "legal_reference": "string",
        "sold_as_vacant": "string",
        "owner_address": "string",
    },
)

# ``op`` is D for a delete. Any other change is an upsert that carries the full new row.
CHANGES = InputTable(
    "housing_changes",
    {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "op": "string",
        **SALES.columns,
    },
)
