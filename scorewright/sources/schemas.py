"""Declared schemas of the feed, the request table and the model state tables.

Inputs are always read with these schemas, never with inference, so a file
with a drifted type fails at read time instead of silently changing results.
"""

from pyspark.sql import types as T

# The landed payment feed, one row per feed line in landing order.
RAW_TRANSACTIONS = T.StructType(
    [
        T.StructField("row_seq", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("subscription_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("country_code", T.IntegerType()),
        T.StructField("provider_id", T.IntegerType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("channel_id", T.IntegerType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("transaction_start_time", T.StringType()),
        T.StructField("pricing_strategy", T.IntegerType()),
        T.StructField("fraud_result", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_TRANSACTIONS.fields]

# Scoring requests as received: one row per arrival, JSON text body.
SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

CLUSTER_CENTERS = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("recency_z", T.DoubleType()),
        T.StructField("frequency_z", T.DoubleType()),
        T.StructField("monetary_z", T.DoubleType()),
        T.StructField("is_high_risk", T.IntegerType()),
        T.StructField("snapshot_time", T.TimestampType()),
    ]
)

FEATURE_SCALES = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("scope", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
    ]
)

WOE_VALUES = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("woe", T.DoubleType()),
    ]
)

SCORE_WEIGHTS = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "raw_transactions": RAW_TRANSACTIONS,
    "score_requests": SCORE_REQUESTS,
    "cluster_centers": CLUSTER_CENTERS,
    "feature_scales": FEATURE_SCALES,
    "woe_values": WOE_VALUES,
    "score_weights": SCORE_WEIGHTS,
}

# Request elements carry the 16 feed fields in CamelCase. Each entry is
# (JSON field name, feed column name, kind), where kind is the JSON type the
# field must have: "string", "integer" or "number".
REQUEST_FIELDS = [
    ("TransactionId", "transaction_id", "string"),
    ("BatchId", "batch_id", "string"),
    ("AccountId", "account_id", "string"),
    ("SubscriptionId", "subscription_id", "string"),
    ("CustomerId", "customer_id", "string"),
    ("CurrencyCode", "currency_code", "string"),
    ("CountryCode", "country_code", "integer"),
    ("ProviderId", "provider_id", "integer"),
    ("ProductId", "product_id", "string"),
    ("ProductCategory", "product_category", "string"),
    ("ChannelId", "channel_id", "integer"),
    ("Amount", "amount", "number"),
    ("Value", "value", "number"),
    ("TransactionStartTime", "transaction_start_time", "string"),
    ("PricingStrategy", "pricing_strategy", "integer"),
    ("FraudResult", "fraud_result", "integer"),
]

# The five categorical model features, in model order.
CATEGORICAL_FEATURES = [
    "product_id",
    "product_category",
    "channel_id",
    "provider_id",
    "pricing_strategy",
]

# The nine standardized numeric model features, in model order.
SCALED_FEATURES = [
    "amount",
    "value",
    "transaction_hour",
    "transaction_day",
    "transaction_month",
    "total_amount",
    "average_amount",
    "transaction_count",
    "std_amount",
]

# Features passed to the model unchanged.
PASSTHROUGH_FEATURES = ["country_code", "fraud_result", "transaction_year"]

MODEL_FEATURES = CATEGORICAL_FEATURES + SCALED_FEATURES + PASSTHROUGH_FEATURES

RFM_FEATURES = ["recency", "frequency", "monetary"]
