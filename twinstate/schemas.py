"""Fixed schemas of feeds, states and twins.

Nothing in this library infers a schema: the feeds are read with the
column types below and payloads are decoded with the four fields of a
turbine state, unknown fields ignored.
"""

from pyspark.sql import types as T

# The fields of a turbine state, in their natural order.
STATE_FIELDS = ("timestamp", "wind_speed_mph", "power", "type")

# Allowed values of the two enumerations of a state.
POWER_VALUES = ("ON", "OFF")
TYPE_VALUES = ("DESIRED", "REPORTED")

# Channels (feeds) a record can arrive on.
REPORTED = "reported"
DESIRED = "desired"

STATE = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("wind_speed_mph", T.DoubleType()),
    T.StructField("power", T.StringType()),
    T.StructField("type", T.StringType()),
])

# Landed feed tables (reported_events / desired_events).
FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("device_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("record_ts", T.TimestampType()),
])

# Hand-fed `key|json` files landed as one row per physical line.
FEED_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("file_mtime", T.TimestampType()),
])

# Export of a twin store, one row per device.
TWIN_STORE = T.StructType([
    T.StructField("device_key", T.StringType()),
    T.StructField("twin_json", T.StringType()),
    T.StructField("dumped_at", T.TimestampType()),
])

# Column order of keyed raw records (a feed tagged with its channel).
RAW_COLUMNS = ("channel", "seq", "device_key", "record_ts", "payload")

# Column order of decoded records.
EVENT_COLUMNS = ("channel", "seq", "device_key", "record_ts",
                 "timestamp", "wind_speed_mph", "power", "type")

SLOT_COLUMNS = tuple(f"{slot}_{field}" for slot in ("desired", "reported")
                     for field in STATE_FIELDS)

# Column order of twin updates.
UPDATE_COLUMNS = ("device_key", "seq", "channel", "record_ts") + SLOT_COLUMNS

# Column order of the current twin table.
TWIN_COLUMNS = ("device_key",) + SLOT_COLUMNS

# Both outputs of the whole dataflow in one frame.
OUTPUT_COLUMNS = ("output", "device_key", "seq", "channel", "record_ts") + SLOT_COLUMNS
