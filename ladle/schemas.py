"""Types, business constants and payload schemas shared by the jobs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)      # stored amounts
AMOUNT = T.DecimalType(28, 4)     # aggregated and derived amounts
SHARE = T.DecimalType(4, 2)       # payout shares

# Open end of a type-2 version.
OPEN_END = dt.datetime(2099, 12, 31, 0, 0, 0)

# Order statuses that end an order's life.
FINAL_STATUSES = ("CLOSED", "CANCELLED")
CLOSED = "CLOSED"

# Settlement: the platform keeps a quarter of the order total.
PROCESSING_FEE_RATE = Decimal("0.25")
# Ledger: couriers keep 95% of tips.
TIP_SHARE = Decimal("0.95")

# Courier payout tiers by the month's mean rating: (upper bound of the mean
# rating, exclusive; share of the order sum; floor per order).  The last tier
# has no upper bound.
PAYOUT_TIERS = (
    (Decimal("4"), Decimal("0.05"), Decimal("100")),
    (Decimal("4.5"), Decimal("0.07"), Decimal("150")),
    (Decimal("4.9"), Decimal("0.08"), Decimal("175")),
    (None, Decimal("0.10"), Decimal("200")),
)

# First-run cursor defaults of the staging consumers.
OUTBOX_START_ID = -1
DOCUMENT_START_TS = dt.datetime(1900, 1, 1)
DELIVERY_START_TS = dt.datetime(2022, 1, 1)

# Documents are taken from their source in batches of at most this many rows.
DOCUMENT_BATCH_ROWS = 10_000
# The delivery service pages its listings in pages of this many rows.
FEED_PAGE_ROWS = 50

BONUS_TRANSACTION = "bonus_transaction"
USER_BALANCE = "user_balance"
USER_RANK = "user_rank"

DELIVERY_COLUMNS = ("order_id", "order_ts", "delivery_id", "courier_id", "address",
                    "delivery_ts", "rate", "sum", "tip_sum")
