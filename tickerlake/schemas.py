"""One explicit schema per entity; every source is conformed to it on entry."""

from pyspark.sql import types as T

# A daily price bar: id is the ticker, an underscore and the ISO date.
BAR = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])
BAR_COLUMNS = [f.name for f in BAR.fields]
PRICE_COLUMNS = ["open", "high", "low", "close"]

# A listed company, keyed by its ticker.
COMPANY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("logo", T.StringType()),
])
COMPANY_COLUMNS = [f.name for f in COMPANY.fields]

# A changelog bar: the bar columns plus the id of the bar it was joined from.
CHANGELOG_BAR_COLUMNS = ["stockid"] + BAR_COLUMNS

# Raw topic records as the feed delivers them.
FEED = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])
FEED_COLUMNS = [f.name for f in FEED.fields]
FEED_ORDER = ["msg_time", "shard", "msg_offset"]
RECORD_KEY = ["topic", "shard", "msg_offset"]

# Feed topics.  Topic names are compared lower-cased.
BARS_TOPIC = "market.bars"
CHANGELOG_TOPIC = "market.bars.latest"
COMPANIES_TOPIC = "market.companies"
BAR_TOPICS = (BARS_TOPIC, CHANGELOG_TOPIC)

# Stored documents carry the store's own object id and, on documents written
# by the join path, a copy of the bar id.
BAR_DOC_COLUMNS = ["oid", "id", "stockid"] + BAR_COLUMNS[1:]

# Retail warehouse sources.
CUSTOMER_COLUMNS = ["customer_id", "zipcode", "city", "state_code",
                    "datetime_created", "datetime_updated"]
ORDER_TIME_COLUMNS = ["order_purchase_timestamp", "order_approved_at",
                      "order_delivered_carrier_date", "order_delivered_customer_date",
                      "order_estimated_delivery_date"]

# Order statuses the marketing mart accepts.
ACCEPTED_ORDER_STATUSES = ["delivered", "invoiced", "shipped", "processing", "canceled",
                           "unavailable"]
