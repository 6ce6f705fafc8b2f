"""Column lists and types of the raw log and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 raw JSON keys of one app event, in their stored order, plus the
# event time ``timestamp``; ``dt`` is the day partition the row was filed in.
RAW_STRING_KEYS = [
    "account", "appid", "appversion", "carrier", "deviceid", "devicetype", "eventid", "ip",
    "nettype", "osname", "osversion", "releasechannel", "resolution", "sessionid",
]
RAW_COLUMNS = [
    "account", "appid", "appversion", "carrier", "deviceid", "devicetype", "eventid", "ip",
    "latitude", "longitude", "nettype", "osname", "osversion", "properties",
    "releasechannel", "resolution", "sessionid", "timestamp",
]

# Raw key -> washed column name.
WASH_RENAMES = {
    "account": "account",
    "appid": "app_id",
    "appversion": "app_version",
    "carrier": "carrier",
    "deviceid": "device_id",
    "devicetype": "device_type",
    "eventid": "event_id",
    "ip": "ip",
    "latitude": "latitude",
    "longitude": "longitude",
    "nettype": "net_type",
    "osname": "os_name",
    "osversion": "os_version",
    "properties": "properties",
    "releasechannel": "release_channel",
    "resolution": "resolution",
    "sessionid": "session_id",
    "timestamp": "ts",
}

WASHED_COLUMNS = list(WASH_RENAMES.values()) + ["dt"]
SPLIT_COLUMNS = WASHED_COLUMNS[:-1] + ["new_session_id", "dt"]
LOCATED_COLUMNS = SPLIT_COLUMNS[:-1] + ["province", "city", "region", "dt"]
DETAIL_COLUMNS = ["guid"] + LOCATED_COLUMNS

# The JSON object of one log line as the collector lands it.  ``timestamp``
# is read as text so that quoted numbers survive and can be validated.
RAW_JSON_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in
     ["account", "appid", "appversion", "carrier", "deviceid", "devicetype", "eventid", "ip"]]
    + [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]
    + [T.StructField(k, T.StringType()) for k in ["nettype", "osname", "osversion"]]
    + [T.StructField("properties", T.MapType(T.StringType(), T.StringType()))]
    + [T.StructField(k, T.StringType()) for k in ["releasechannel", "resolution", "sessionid", "timestamp"]]
)

# Four fields extracted from an ``app-events`` topic record.
TOPIC_EVENT_SCHEMA = T.StructType([
    T.StructField("deviceid", T.StringType()),
    T.StructField("eventid", T.StringType()),
    T.StructField("devicetype", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

ATTRIBUTION_COLUMNS = ["model_id", "guid", "attr_event", "attr_alg", "attr_weight"]

PAGE_VIEW_WIDE_COLUMNS = [
    "url", "session_id", "guid", "stay_long", "ref_url", "ts", "is_new", "follow_pv",
    "is_exit", "is_enter", "ref_type", "dt",
]
