"""Match touches to orders.

A touch matches an order line if it has the same visitor and site, occurred at or before the purchase, and
links to one of the line's deals or categories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from linkledger.functions.clock import hours_between
from linkledger.functions.labels import has_target_kind
from linkledger.operators.crowding import split_skewed_keys
from linkledger.operators.ranking import keep_latest
from linkledger.operators.timeline import as_of_join
from linkledger.plans.orders import CATEGORY_LEVELS
from linkledger.plans.touches import TOUCH_KEY, VISITOR_KEY

# The columns that identify a touch's target, and the order line columns they are matched against.
TARGET_KEY = ["kind", "target_id"]
TARGET_COLUMNS = ["deals", *(f"{level}_id" for level in CATEGORY_LEVELS)]

_TARGET_MATCH_CONDITION = " OR ".join(
    ["kind = 'DEAL' AND array_contains(deals, target_id)"]
    + [
        f"kind = '{level.upper()}' AND target_id = {level}_id"
        for level in CATEGORY_LEVELS
    ]
)


def explode_targets(lines: DataFrame) -> DataFrame:
    """Explode order lines to one row per deal or category, replacing ``deals`` with ``kind`` and ``target_id``."""
    category_ids = ", ".join(f"{level}_id" for level in CATEGORY_LEVELS)
    kinds = ", ".join(f"'{level.upper()}'" for level in CATEGORY_LEVELS)
    targets_expr = (
        f"concat(array({category_ids}), array_distinct(coalesce(deals, array())))"
    )
    line_cols = [name for name in lines.columns if name != "deals"]
    return (
        lines.selectExpr(
            *line_cols, f"posexplode({targets_expr}) AS (place, target_id)"
        )
        .filter("target_id IS NOT NULL")
        .selectExpr(
            *line_cols,
            f"coalesce(get(array({kinds}), place), 'DEAL') AS kind",
            "target_id",
        )
    )


class Matches:
    """Matches between tracked order lines and touches. Both inputs are read multiple times.

    ``pairs`` holds the matches for non-skewed visitors. Skewed visitors have too many to enumerate, so their
    lines and touches stay unjoined in ``crowded``, to be processed with running aggregates over ``keys``.

    Args:
        owner: the join key columns that identify who a line or touch belongs to.
        any_target: if true, match touches regardless of their target.
    """

    def __init__(
        self,
        tracked: DataFrame,
        touches: DataFrame,
        *,
        owner: Sequence[str] = VISITOR_KEY,
        any_target: bool = False,
    ) -> None:
        self.tracked = tracked.dropna(subset=[*owner, "track_time"])
        self.keys = [*owner] if any_target else [*owner, *TARGET_KEY]
        candidates = touches if any_target else touches.filter(has_target_kind())
        (lines, touches), self.crowded = split_skewed_keys(
            self.tracked, candidates, owner
        )
        prior_touches = touches.join(lines, [*owner]).filter("touch_time <= track_time")
        self.pairs = (
            prior_touches
            if any_target
            else prior_touches.filter(_TARGET_MATCH_CONDITION)
        ).drop("deals")
        self._any_target = any_target

    def order_touches(self) -> DataFrame:
        """Return the matches for non-skewed visitors, deduplicated to one row per order and touch."""
        columns = dict.fromkeys(["order_id", "track_time", *TOUCH_KEY, *self.keys])
        return self.pairs.selectExpr(*columns).repartition("order_id").distinct()

    def crowded_orders(self) -> DataFrame:
        """Return the distinct join keys of skewed visitors' orders. A touch has one key, so it is counted once."""
        return (
            self._crowded_lines()
            .selectExpr("order_id", "track_time", *self.keys)
            .distinct()
        )

    def crowded_touches(self) -> DataFrame:
        return self.crowded[1]

    def latest(self) -> DataFrame:
        """Pair each order with its latest matching touch, regardless of age, and add the ``hours`` between them.

        Ties are kept. Pairs are deduplicated on all columns except ``deals``.
        """
        candidates = self.pairs
        if self.crowded:
            touches = self.crowded_touches()
            skewed_matches = as_of_join(
                self._crowded_lines(), touches, self.keys, "track_time", "touch_time"
            )
            latest_skewed = keep_latest(skewed_matches, ["order_id"], "touch_time")
            candidates = candidates.unionByName(
                touches.join(latest_skewed, [*self.keys, "touch_time"])
            )
        latest_pairs = keep_latest(candidates, ["order_id"], "touch_time").distinct()
        return latest_pairs.withColumn(
            "hours", hours_between("touch_time", "track_time")
        )

    def _crowded_lines(self) -> DataFrame:
        lines = self.crowded[0]
        return lines.drop("deals") if self._any_target else explode_targets(lines)
