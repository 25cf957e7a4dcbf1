"""Declared schemas: nothing in curbwatch infers a type from the data."""

from pyspark.sql import types as T

# A record of the telemetry topic as it is kept in the message log.
RECORD = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

# The drone message inside a payload.  The drone id and the code are read as
# text because the wire carries them as quoted numbers (sometimes bare ones).
VIOLATION = T.StructType([
    T.StructField("violationId", T.StringType()),
    T.StructField("imageId", T.StringType()),
    T.StructField("violationCode", T.StringType()),
])
MESSAGE = T.StructType([
    T.StructField("DroneId", T.StringType()),
    T.StructField("violation", VIOLATION),
    T.StructField("date", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# The observation shared by drones and tickets, in column order.
OBSERVATION_COLUMNS = ["drone_id", "violation_id", "image_id", "violation_code",
                       "date", "latitude", "longitude"]
OBSERVATION = T.StructType([
    T.StructField("drone_id", T.StringType()),
    T.StructField("violation_id", T.StringType()),
    T.StructField("image_id", T.StringType()),
    T.StructField("violation_code", T.IntegerType()),
    T.StructField("date", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# The split layouts of the lake: positions and violation details.
POSITION_COLUMNS = ["drone_id", "violation_id", "date", "latitude", "longitude"]
VIOLATION_DETAIL_COLUMNS = ["violation_id", "image_id", "violation_code"]

# Lake buckets and the dataset names used in reports.
SOURCE_OF_BUCKET = {"drone-lake": "drones", "ticket-lake": "tickets"}

# The stored curated table: observations of both datasets with their event
# time, partitioned by dataset and event day (text, 'unparsed-…' without a date).
CURATED = T.StructType([T.StructField("source", T.StringType())] + OBSERVATION.fields + [
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("event_day", T.StringType()),
])
