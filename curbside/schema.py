"""Column names, header names, schemas and defaults of the citation data."""

from __future__ import annotations

from pyspark.sql import types as T

# The nineteen citation columns in file order, as snake_case names.
CITATION_COLUMNS = [
    "ticket_number",
    "issue_date",
    "issue_time",
    "meter_id",
    "marked_time",
    "rp_state_plate",
    "plate_expiry_date",
    "vin",
    "make",
    "body_style",
    "color",
    "location",
    "route",
    "agency",
    "violation_code",
    "violation_description",
    "fine_amount",
    "latitude",
    "longitude",
]

# Header names of the published citation CSV file, in the same order.
CITATION_CSV_HEADER = [
    "Ticket number",
    "Issue Date",
    "Issue time",
    "Meter Id",
    "Marked Time",
    "RP State Plate",
    "Plate Expiry Date",
    "VIN",
    "Make",
    "Body Style",
    "Color",
    "Location",
    "Route",
    "Agency",
    "Violation code",
    "Violation Description",
    "Fine amount",
    "Latitude",
    "Longitude",
]

CITATION_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CITATION_COLUMNS])

# Positions (0-based) of the fields read from a headerless citation line.
LINE_POSITIONS = {
    "ticket_number": 0,
    "plate_state": 5,
    "violation_code": 14,
    "violation_description": 15,
    "fine": 16,
}

# The five-field record relayed between CSV files and JSON messages.
RECORD_FIELDS = ["id", "name", "year", "rating", "duration"]
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("rating", T.DoubleType(), True),
        T.StructField("duration", T.IntegerType(), True),
    ]
)
RECORD_DDL = "id INT, name STRING, year INT, rating DOUBLE, duration INT"

# Captured or live topic rows, as this library exposes them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# Lines of files dropped into a watched folder.
FILE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_number", T.IntegerType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Default cells of the heat-map report: these routes against these descriptions.
HEATMAP_ROUTES = ["00600", "00500", "00402", "00401"]
HEATMAP_DESCRIPTIONS = [
    "NO PARK/STREET CLEAN",
    "METER EXP.",
    "RED ZONE",
    "PREFERENTIAL PARKING",
    "DISPLAY OF TABS",
]

# Years of the yearly ticket report.
REPORT_YEARS = [2015, 2016, 2017, 2018]

# Metric topics of the live job, and the sliding window it uses.
METRIC_TOPICS = {"count": "real1", "fine_sum": "real2", "code_count": "real3", "state_max": "real4"}
WINDOW_SIZE = "10 seconds"
WINDOW_SLIDE = "2 seconds"
