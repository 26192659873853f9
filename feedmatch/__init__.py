"""Reconciliation of two independent records of the same transactions, on Spark.

Give it two raw feeds and a :class:`~feedmatch.spec.FeedSpec`; it validates every
value, pairs records by key, classifies each pair as a match or a break within the
field tolerances, quarantines whatever cannot be compared with the reason, and reports
exposure and counterparty risk. A fault injector turns a clean feed into a labelled
counterparty feed so that a pipeline can be checked end to end.
"""

from feedmatch.spec import CARD_TRANSACTIONS, FIXED_RUN, FeedSpec, FieldSpec, RunSpec

__all__ = ["CARD_TRANSACTIONS", "FIXED_RUN", "FeedSpec", "FieldSpec", "RunSpec"]
