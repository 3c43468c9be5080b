"""Attribution rules that split an order's credit across its touches."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from linkledger.functions.clock import MICROS_PER_HOUR

HALF_LIFE = 24 * MICROS_PER_HOUR


@dataclass(frozen=True)
class AttributionModel:
    """Defines a touch's share of an order's credit as the sum of up to four rates.

    Each rate is a SQL expression over per-order columns: ``touches`` (the touch count), ``first_ties`` and
    ``last_ties`` (the touch counts at the earliest and latest timestamps), and ``recency`` (the total touch weight).

    Attributes:
        every: credited equally to all touches.
        recent: credited to all touches by weight, which starts at 1 and halves with every ``HALF_LIFE``.
        first, last: credited to the touches at the earliest and latest timestamps, respectively.
    """

    every: str | None = None
    recent: str | None = None
    first: str | None = None
    last: str | None = None

    @property
    def rates(self) -> dict[str, str]:
        return {rate_name: rate for rate_name, rate in asdict(self).items() if rate}

    def of(self, amount: str) -> AttributionModel:
        """Return a copy of this model that attributes ``amount``, such as ``value_usd``, instead of the order count."""
        return AttributionModel(
            **{
                rate_name: f"({rate}) * {amount}"
                for rate_name, rate in self.rates.items()
            }
        )


def u_shaped_model(middle_share: float) -> AttributionModel:
    """Build a model where middle touches, if any, get ``middle_share`` and first and last split the rest equally."""
    middle_count = "(touches - first_ties - last_ties)"
    middle_credit = f"IF({middle_count} > 0, {middle_share}D, 0D)"
    base_rate = f"{middle_credit} / greatest({middle_count}, 1)"
    endpoint_credit = f"(1 - {middle_credit}) / 2"
    return AttributionModel(
        every=base_rate,
        first=f"{endpoint_credit} / first_ties - {base_rate}",
        last=f"{endpoint_credit} / last_ties - {base_rate}",
    )


MODELS = {
    "last": AttributionModel(last="1 / last_ties"),
    "first": AttributionModel(first="1 / first_ties"),
    "linear": AttributionModel(every="1 / touches"),
    "decay": AttributionModel(recent="1 / recency"),
    "position": u_shaped_model(0.2),
}
