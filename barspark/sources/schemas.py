"""Declared schemas of the market tables.

Every reader passes one of these to Spark, so a scan never infers types and a
file with a stray column or type cannot change a job's plan. Times are
``TIMESTAMP_NTZ`` holding UTC wall-clock values.
"""

from pyspark.sql import types as T

TICKS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("seq", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.DoubleType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

EXCHANGES = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("tz", T.StringType()),
    T.StructField("open_min", T.IntegerType()),
    T.StructField("close_min", T.IntegerType()),
    T.StructField("ext_open_min", T.IntegerType()),
    T.StructField("ext_close_min", T.IntegerType()),
])

SPLITS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ex_date", T.DateType()),
    T.StructField("ratio", T.DoubleType()),
])

CONTRACTS = T.StructType([
    T.StructField("root", T.StringType()),
    T.StructField("contract_id", T.LongType()),
    T.StructField("expiry", T.DateType()),
])

CONTRACT_TICKS = T.StructType([
    T.StructField("root", T.StringType()),
    T.StructField("contract_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("seq", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.DoubleType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

LISTINGS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("local_description", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("pricescale", T.LongType()),
    T.StructField("minmov", T.IntegerType()),
    T.StructField("minmove2", T.IntegerType()),
    T.StructField("fractional", T.BooleanType()),
    T.StructField("is_tradable", T.BooleanType()),
    T.StructField("update_mode", T.StringType()),
    T.StructField("original_name", T.StringType()),
    T.StructField("pro_name", T.StringType()),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("n_bars", T.IntegerType()),
    T.StructField("fut_contract", T.StringType()),
    T.StructField("extended_session", T.BooleanType()),
])

CAPTURES = T.StructType([
    T.StructField("capture_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("chunk", T.StringType()),
])

SEARCHES = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("exchange", T.StringType()),
])

SEARCH_RESPONSES = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("body", T.StringType()),
])

BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

SCHEMAS = {
    "ticks": TICKS,
    "exchanges": EXCHANGES,
    "splits": SPLITS,
    "contracts": CONTRACTS,
    "contract_ticks": CONTRACT_TICKS,
    "listings": LISTINGS,
    "requests": REQUESTS,
    "captures": CAPTURES,
    "searches": SEARCHES,
    "search_responses": SEARCH_RESPONSES,
}
