"""Generate a small, random, synthetic shop dataset in which edge cases are frequent.

IDs, timestamps and labels have low cardinality, so orders have multiple lines and visitors, touches tie,
and lags fall exactly on window boundaries. Every nullable field is sometimes null,
and the session export contains deliberately malformed lines.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.rows import hit, order, session, track

VISITORS = ["0", "0", "0", "0", "1", "01", "a", "b", "é", ""]
SITES = ["MLB"] * 9 + ["MLM"] * 4 + ["MLC", " mlb\xa0"]
LABELS = [
    *(
        "HOME_L1=1",
        "HOME_L1=1",
        "MENU_L1=+01",
        "HOME_L1=2",
        "HOME_L2=1",
        "HOME_L2= 2 ",
        "MENÚ_L2=3",
    ),
    *(
        "HOME_L3=1",
        "HOME_L3=2",
        "DEAL_ID=MLB1",
        "DEAL_ID=MLB2",
        "TOP_DEAL=MLM2",
        "HOME_L3=77",
    ),
    *(
        "DEAL",
        "DEALS=MLB1",
        "HOME_L1=1.0",
        "HOME_L2=99999999999999999999",
        "=_L1=1",
        "home_l1=1",
        "",
        None,
    ),
]
START = datetime(2018, 10, 19, 23)
HOURS = [
    week * 169 + hours for week in range(4) for hours in (0, 1, 25, 49, 73, 97, 150)
]


class EdgeCaseDataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        sessions = self.with_copies([self.session() for _ in range(320)])
        orders = self.with_copies(
            [self.order(self.random.randrange(130)) for _ in range(200)]
        )
        packs = self.with_copies([self.pack() for _ in range(25)])
        tracks = [
            row
            for order_line in orders
            for row in self.tracks(order_line, packs, sessions)
        ]
        self.tables = {
            "web_sessions": sessions,
            "shop_orders": orders,
            "cart_packs": packs,
            "purchase_tracks": self.with_copies(tracks),
            "order_changes": self.with_copies(
                [self.change(i, orders) for i in range(90)]
            ),
            "hit_feed": self.with_copies([self.live_hit(i) for i in range(250)]),
            "session_dump": [self.export_line(i, sessions) for i in range(60)],
            "deal_calendar": [self.deal(i) for i in range(1, 5)],
        }

    def pick(self, *values):
        return self.random.choice(values)

    def mostly(self, default, *alternatives):
        return (
            default if self.random.random() < 0.93 else self.pick(None, *alternatives)
        )

    def with_copies(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def time(self):
        return START + timedelta(hours=self.pick(*HOURS))

    def hit(self):
        category = self.pick(
            "LANDINGS", "LANDINGS", "MY_LANDINGS", "PRODUCT", "CART", "CHECKOUT"
        )
        app = self.pick(None, None, "Shop iOS", "Shop Android", "Other app")
        devices = [self.pick("mobile", "desktop", "tablet", "watch", None)]
        if "LANDINGS" not in category or app == "Shop iOS":
            devices *= self.pick(1, 1, 1, 2)
        row = hit(
            self.pick(*LABELS),
            self.mostly(self.pick(0, 0, 1, 1000, 2000, 700_000)),
            category=category,
            action=self.pick(
                "SUPERMERCADO", "SUPERMERCADO", "SUPERMERCADO_HOGAR", "MODA"
            ),
            app=app,
            devices=devices,
        )
        return self.mostly(
            row, row | {"event_info": None}, row | {"custom_dimensions": None}
        )

    def session(self):
        start_time = self.time() - timedelta(seconds=self.pick(0, 1, 2))
        hits = [self.hit() for _ in range(self.pick(0, 2, 4, 12))]
        row = session(
            self.pick(*VISITORS), start_time, *hits, site=self.mostly(self.pick(*SITES))
        )
        return row | {
            "business_unit": self.mostly("ML", "ml"),
            "hits": self.mostly(hits),
        }

    def order(self, order_id):
        return order(
            order_id,
            day=self.time().date(),
            site=self.mostly(self.pick(*SITES)),
            price=self.pick("0.00", "1.01", "19.99", "250.50", None),
            qty=self.mostly(self.pick(1, 1, 3)),
            item=self.pick(1, 2),
            deals=self.pick(None, [], [1], [2, 2], [1, None, 2]),
            supermarket=self.mostly(True, False),
            ord_pack_id=self.pick(None, None, self.random.randrange(18)),
            ord_tgmv_flg=self.mostly(True, False),
            cc_usd_ratio=self.mostly(Decimal("0.5000")),
            ord_buyer=self.mostly({"id": self.random.randrange(45)}),
            ord_category=self.mostly(
                {f"id_l{level}": self.mostly(self.pick(1, 2, 3)) for level in (1, 2, 3)}
            ),
            ord_status=self.mostly("paid", "cancelled", "Cancelled"),
        )

    def pack(self):
        return {
            "pck_pack_id": self.random.randrange(16),
            "pck_pack_purchase_id": self.mostly(self.random.randrange(900, 908)),
            "pck_pack_date_created_dttm": self.mostly(self.time()),
        }

    def tracks(self, order_line, packs, sessions):
        purchase_ids = [
            pack["pck_pack_purchase_id"]
            for pack in packs
            if pack["pck_pack_id"] == order_line["ord_pack_id"]
        ]
        site = (order_line["sit_site_id"] or "").strip().upper()
        base_time = START + timedelta(
            hours=HOURS[order_line["ord_order_id"] % len(HOURS)]
        )
        for _ in range(self.pick(0, 1, 1, 2, 3)):
            session_row = self.pick(*sessions)
            time = base_time + timedelta(microseconds=self.pick(0, 0, 0, -1, -1000))
            yield track(
                self.pick(*purchase_ids or [None]) or order_line["ord_order_id"],
                self.mostly(session_row["full_visitor_id"]),
                time,
                site=site,
                track_date=self.pick(
                    time.date(),
                    order_line["ord_created_dt"] + timedelta(days=self.pick(0, 1, 2)),
                ),
                track_time=self.mostly(time),
                session_id=self.mostly(
                    f"{session_row['full_visitor_id']}{session_row['visit_start_time']}"
                ),
                checkout_type=self.pick("cart", "direct", None),
                item_id=self.mostly(
                    self.pick(site, f"\t{site.lower()}")
                    + str(order_line["ord_item"]["id"])
                ),
                product_quantity=self.mostly(order_line["ord_item"]["qty"], 9),
                product_revenue=self.pick(1_010_000, 1_005_000, -1_005_000, None),
            )

    def change(self, change_id, orders):
        before = self.pick(*orders[:70])
        after = self.pick(
            {"ord_order_id": before["ord_order_id"], "is_deleted": True},
            before | {"ord_status": self.pick("cancelled", "paid", None)},
            self.order(self.pick(before["ord_order_id"], 500 + change_id)),
        )
        return {
            "change_id": change_id,
            "changed_at": datetime(2018, 11, self.pick(17, 18)),
            "is_deleted": False,
        } | after

    def live_hit(self, hit_id):
        time = datetime(2018, 11, 17, 18) + timedelta(
            minutes=30 * self.random.randrange(40)
        )
        time += timedelta(microseconds=self.pick(0, 0, 1))
        return {
            "hit_id": hit_id,
            "received_at": time + timedelta(hours=self.pick(-1, 0, 1, 30)),
            "hit_at": self.mostly(time),
            "full_visitor_id": self.mostly(self.pick(*VISITORS)),
            "site": self.pick(*SITES),
            "business_unit": self.mostly("ML"),
            "event_category": self.mostly("LANDINGS", "CART"),
            "event_action": self.mostly("SUPERMERCADO", "MODA"),
            "event_label": self.mostly(self.pick(*LABELS[:4])),
        }

    def export_line(self, line_id, sessions):
        session_row = self.pick(
            self.session(), self.pick(*sessions[:25]) | {"hits": self.session()["hits"]}
        )
        text = json.dumps(session_row, default=str)
        malformed = self.pick(None, " ", text[:-1], text.replace("2018-", "18-"))
        return {
            "line_id": line_id,
            "file_name": f"export-{line_id % 2}",
            "line_text": self.pick(text, text, malformed),
        }

    def deal(self, deal_id):
        return {
            "deal_id": deal_id,
            "site": ["MLM", "MLB"][deal_id % 2],
            "starts_on": date(2018, 10, 28),
            "ends_on": self.pick(None, date(2018, 11, 6)),
            "budget_usd": [None, Decimal(100), Decimal(0)][deal_id % 3],
        }
