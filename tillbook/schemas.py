"""Table schemas, routing table and business constants shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Envelope of the message log, as a Kafka source (or a file copy of one) delivers it.
EVENT_LOG_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Requests received by the account service.
REQUESTS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("action", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
])

CATALOGUE_SCHEMA = T.StructType([
    T.StructField("asset_name", T.StringType()),
    T.StructField("asset_type", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("as_of", T.DateType()),
])

LOT_SCHEMA = T.StructType([
    T.StructField("asset_name", T.StringType()),
    T.StructField("asset_type", T.StringType()),
    T.StructField("number_of", T.DoubleType()),
    T.StructField("original_value", T.DoubleType()),
    T.StructField("current_value", T.DoubleType()),
    T.StructField("transaction_date", T.StringType()),
])

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("as_of", T.StringType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("original_value", T.DoubleType()),
    T.StructField("total_value", T.DoubleType()),
    T.StructField("transactions", T.ArrayType(LOT_SCHEMA)),
])

# Landed tables: route name, output folder, and the event types it takes (case-sensitive).
# The account-inquiry route takes both spellings the service has used.
ROUTES = [
    ("asset_prices", "return_asset_price",
     ["return_asset_price", "return_account_info", "return_account_information"]),
    ("account_status", "account_status", ["open_account", "delete_account"]),
    ("asset_transactions", "asset_transactions", ["buy_asset", "sell_asset"]),
    ("cash_transactions", "cash_transactions", ["make_deposit", "make_withdrawal"]),
]
ROUTE_NAMES = [name for name, _, _ in ROUTES]
ROUTE_OF_TYPE = {t: name for name, _, types in ROUTES for t in types}
ROUTED_TYPES = sorted(ROUTE_OF_TYPE)

# Columns of every landed table; asset_prices leaves the last four null.
LANDED_COLUMNS = [
    "raw_event", "timestamp", "Accept", "Host", "User_Agent", "event_type", "description",
    "Content_Length", "Accept_Encoding", "Connection", "Content_Type",
]
EXTENDED_COLUMNS = ["Content_Length", "Accept_Encoding", "Connection", "Content_Type"]

# Header members as they appear on the wire, and the column each lands in.
WIRE_HEADERS = {
    "Accept": "Accept",
    "Host": "Host",
    "User-Agent": "User_Agent",
    "Content-Length": "Content_Length",
    "Accept-Encoding": "Accept_Encoding",
    "Connection": "Connection",
    "Content-Type": "Content_Type",
}

# Annual continuously compounded growth rate per asset type; other types have no price.
ANNUAL_RATES = {"stock": 0.10, "bond": 0.04, "cash": 0.0}
DAYS_PER_YEAR = 365

# The ten request actions the service understands, and the body members each needs.
REQUIRED_MEMBERS = {
    "open_account": ["user_id", "full_name"],
    "delete_account": ["user_id", "full_name"],
    "deposit": ["user_id", "amount"],
    "withdraw": ["user_id", "amount"],
    "buy_asset": ["user_id", "asset_name", "number_of"],
    "sell_asset": ["user_id", "asset_name", "number_of"],
    "return_price": [],
    "return_asset_price": ["asset_name"],
    "return_account_info": ["user_id"],
    "default": [],
}
ACTIONS = list(REQUIRED_MEMBERS)
BODY_MEMBERS = ["user_id", "full_name", "amount", "asset_name", "number_of"]

# Event type the service emits for each accepted action.
EVENT_TYPE_OF_ACTION = {
    "default": "default",
    "return_price": "return_asset_price",
    "return_asset_price": "return_asset_price",
    "return_account_info": "return_account_information",
    "open_account": "open_account",
    "delete_account": "delete_account",
    "deposit": "make_deposit",
    "withdraw": "make_withdrawal",
    "buy_asset": "buy_asset",
    "sell_asset": "sell_asset",
}
ALL_PRICES_DESCRIPTION = "Return price for all assets"

# Largest amount a request may carry, in cents (sixteen digits).
MAX_AMOUNT_CENTS = 10 ** 16 - 1
