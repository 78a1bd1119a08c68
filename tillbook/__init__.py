"""tillbook: Spark-native analytics for an account and trading activity service.

The package turns a message log of JSON events, a table of account requests, an asset
catalogue and saved account documents into landed tables, reports, a per-user ledger and
portfolio valuations.  Every job is a DataFrame-to-DataFrame function; the batch and
streaming entry points share the same column expressions.
"""

__all__ = ["schemas"]
