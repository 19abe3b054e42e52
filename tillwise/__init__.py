"""Customer analytics for retail order data, on Spark.

Order lines are aggregated into an invoice ledger and a price list. Customer profiles, scores and
snapshots are derived from the ledger, and the snapshots are the input to classification and clustering.
"""
