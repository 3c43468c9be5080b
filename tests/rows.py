"""Source row builders with neutral defaults. All IDs, names and amounts are synthetic."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from linkledger.settings import SITE_ZONES
from linkledger.sources.schemas import SCHEMAS

NOON = datetime(2018, 11, 10, 12)


def order(
    order_id,
    *,
    day=NOON.date(),
    site="MLA",
    price="10.00",
    qty=1,
    item=None,
    deals=(),
    **changes,
):
    item_fields = {
        "id": order_id if item is None else item,
        "qty": qty,
        "unit_price": price and Decimal(price),
        "supermarket_flg": changes.pop("supermarket", True),
        "deals": deals,
    }
    return {
        "ord_order_id": order_id,
        "ord_created_dt": day,
        "sit_site_id": site,
        "ord_pack_id": None,
        "ord_item": item_fields,
        "ord_tgmv_flg": True,
        "cc_usd_ratio": Decimal(1),
        "ord_buyer": {"id": order_id},
        "ord_category": {"id_l1": 1, "id_l2": 2, "id_l3": 3},
        "ord_status": "paid",
    } | changes


def track(order_id, visitor_id, time=NOON, *, site="MLA", **changes):
    return {
        "transaction_id": str(order_id),
        "track_date": time.date(),
        "site": site,
        "business_unit": "ML",
        "full_visitor_id": visitor_id,
        "session_id": None,
        "track_time": time,
        "checkout_type": "direct",
        "item_id": f"{site}{order_id}",
        "product_quantity": 1,
        "product_revenue": 10_000_000,
    } | changes


def hit(
    label=None,
    offset_ms=0,
    *,
    category="LANDINGS",
    action="SUPERMERCADO",
    app=None,
    devices=("mobile",),
):
    return {
        "hit_time": offset_ms,
        "event_info": {
            "event_category": category,
            "event_action": action,
            "event_label": label,
        },
        "app_info": app and {"app_name": app},
        "custom_dimensions": [
            {"dim_index": 2, "dim_value": "desktop"},
            *({"dim_index": 1, "dim_value": device} for device in devices),
        ],
    }


def session(visitor_id, start_time, *hits, site="MLA", **changes):
    """Build a web session row. ``start_time`` is in the site's local time."""
    zone = ZoneInfo(SITE_ZONES.get(site, "America/Santiago"))
    return {
        "full_visitor_id": visitor_id,
        "visit_start_time": int(start_time.replace(tzinfo=zone).timestamp()),
        "session_date": start_time.date(),
        "site": site,
        "business_unit": "ML",
        "hits": list(hits),
    } | changes


def add_file(data_dir, table, rows):
    """Append rows to a table in ``data_dir`` as a new Parquet file."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])),
        table_dir / file_name,
    )


def write_tables(data_dir, **tables):
    """Write all source tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    for table in SCHEMAS:
        add_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def add_partitioned_files(data_dir, table, rows, partition_col):
    """Append rows to a table partitioned by ``partition_col``."""
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))
    pq.write_to_dataset(
        arrow_table, Path(data_dir, f"{table}.parquet"), partition_cols=[partition_col]
    )
