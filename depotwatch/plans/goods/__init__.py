"""Climate exposure and risk analysis for stored goods."""

from depotwatch.plans.goods.chains import lot_chain_exposure
from depotwatch.plans.goods.lots import (
    lot_exposure,
    lot_recall_trace,
    stream_goods_at_risk,
)

__all__ = [
    "lot_chain_exposure",
    "lot_exposure",
    "lot_recall_trace",
    "stream_goods_at_risk",
]
