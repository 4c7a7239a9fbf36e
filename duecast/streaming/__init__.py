"""Structured Streaming jobs that process files as they arrive.

Late data is always accepted, so there are no watermarks. Small per-loan or per-customer state uses
Spark's state store. State that grows with every row is stored in Parquet tables partitioned by
month and batch-joined to each micro-batch, which lets Spark split skewed keys across tasks.
"""

from duecast.streaming.deliveries import DeliveryStream
from duecast.streaming.payments import CadenceTracker, MonthlyCollections, PaymentIngest
from duecast.streaming.profiles import ProfileUpsert
from duecast.streaming.scores import OutcomeScoreMatch, RequestScoring

__all__ = [
    "CadenceTracker",
    "DeliveryStream",
    "MonthlyCollections",
    "OutcomeScoreMatch",
    "PaymentIngest",
    "ProfileUpsert",
    "RequestScoring",
]
