"""Schema definitions and validation for the source tables."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_LONG = LongType()
_FLAG = BooleanType()
_DATE, _TIME = DateType(), TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_HIT_SCHEMA = _struct(
    hit_time=_LONG,
    event_info=_struct(event_category=_TEXT, event_action=_TEXT, event_label=_TEXT),
    app_info=_struct(app_name=_TEXT),
    custom_dimensions=ArrayType(_struct(dim_index=_LONG, dim_value=_TEXT)),
)

_ORDER_FIELDS = dict(
    ord_order_id=_LONG,
    ord_created_dt=_DATE,
    sit_site_id=_TEXT,
    ord_pack_id=_LONG,
    ord_item=_struct(
        id=_LONG,
        qty=_LONG,
        unit_price=DecimalType(12, 2),
        supermarket_flg=_FLAG,
        deals=ArrayType(_LONG),
    ),
    ord_tgmv_flg=_FLAG,
    cc_usd_ratio=DecimalType(10, 4),
    ord_buyer=_struct(id=_LONG),
    ord_category=_struct(
        id_l1=_LONG,
        name_l1=_TEXT,
        id_l2=_LONG,
        name_l2=_TEXT,
        id_l3=_LONG,
        name_l3=_TEXT,
    ),
    ord_status=_TEXT,
)

SCHEMAS = {
    "shop_orders": _struct(**_ORDER_FIELDS),
    "cart_packs": _struct(
        pck_pack_id=_LONG, pck_pack_purchase_id=_LONG, pck_pack_date_created_dttm=_TIME
    ),
    "purchase_tracks": _struct(
        transaction_id=_TEXT,
        track_date=_DATE,
        site=_TEXT,
        business_unit=_TEXT,
        full_visitor_id=_TEXT,
        session_id=_TEXT,
        track_time=_TIME,
        checkout_type=_TEXT,
        item_id=_TEXT,
        product_quantity=_LONG,
        product_revenue=_LONG,
    ),
    "web_sessions": _struct(
        full_visitor_id=_TEXT,
        visit_start_time=_LONG,
        session_date=_DATE,
        site=_TEXT,
        business_unit=_TEXT,
        hits=ArrayType(_HIT_SCHEMA),
    ),
    "order_changes": _struct(
        change_id=_LONG, changed_at=_TIME, is_deleted=_FLAG, **_ORDER_FIELDS
    ),
    "hit_feed": _struct(
        hit_id=_LONG,
        received_at=_TIME,
        hit_at=_TIME,
        full_visitor_id=_TEXT,
        site=_TEXT,
        business_unit=_TEXT,
        event_category=_TEXT,
        event_action=_TEXT,
        event_label=_TEXT,
        app_name=_TEXT,
        device=_TEXT,
    ),
    "session_dump": _struct(line_id=_LONG, file_name=_TEXT, line_text=_TEXT),
    "deal_calendar": _struct(
        deal_id=_LONG,
        site=_TEXT,
        deal_name=_TEXT,
        starts_on=_DATE,
        ends_on=_DATE,
        budget_usd=DecimalType(12, 2),
    ),
}


def check_schema(table: str, actual: StructType) -> None:
    """Raise one ``SchemaError`` listing all missing or mistyped columns, at any depth. Extra columns are allowed."""
    mismatches = list(_find_schema_mismatches(table, SCHEMAS[table], actual))
    if mismatches:
        raise SchemaError("; ".join(mismatches))


def _find_schema_mismatches(
    path: str, expected: DataType, actual: DataType
) -> Iterator[str]:
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        actual_types = {field.name.lower(): field.dataType for field in actual}
        for field in expected:
            if field.name in actual_types:
                yield from _find_schema_mismatches(
                    f"{path}.{field.name}", field.dataType, actual_types[field.name]
                )
            else:
                yield f"{path}.{field.name} is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _find_schema_mismatches(
            f"{path}[]", expected.elementType, actual.elementType
        )
    elif expected != actual:
        yield f"{path} is {actual.simpleString()}, not {expected.simpleString()}"
