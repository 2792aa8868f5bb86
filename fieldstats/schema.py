"""Column names, record schemas and the defaults shared by every job.

The observation record is one flat row per field reading. Storage names are
the ones the landed file and the message topic use; the dashboard works with
a few renamed columns (``EXPLORATION_NAMES``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Storage names of the observation record, in table order.
RECORD_ID = "record_id"
FIELD_ID = "field_id"
OBSERVED_AT = "observed_at"
REGION = "Region"
SOIL = "Soil_Type"
CROP = "Crop"
RAIN = "Rainfall_mm"
TEMP = "Temperature_Celsius"
FERT = "Fertilizer_Used"
IRR = "Irrigation_Used"
WEATHER = "Weather_Condition"
DAYS = "Days_to_Harvest"
YIELD = "Yield_tons_per_hectare"
HUMIDITY = "Humidity_pct"
PH = "Soil_pH"
NPK = "NPK_Score"

FLAG_COLUMNS = (FERT, IRR)
CATEGORY_COLUMNS = (REGION, SOIL, CROP, WEATHER)

# The landed observation table, flags still as text.
OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField(RECORD_ID, T.LongType()),
        T.StructField(FIELD_ID, T.LongType()),
        T.StructField(OBSERVED_AT, T.TimestampType()),
        T.StructField(REGION, T.StringType()),
        T.StructField(SOIL, T.StringType()),
        T.StructField(CROP, T.StringType()),
        T.StructField(RAIN, T.DoubleType()),
        T.StructField(TEMP, T.DoubleType()),
        T.StructField(FERT, T.StringType()),
        T.StructField(IRR, T.StringType()),
        T.StructField(WEATHER, T.StringType()),
        T.StructField(DAYS, T.IntegerType()),
        T.StructField(YIELD, T.DoubleType()),
        T.StructField(HUMIDITY, T.DoubleType()),
        T.StructField(PH, T.DoubleType()),
        T.StructField(NPK, T.IntegerType()),
    ]
)

# One message on the observation topic: the thirteen fields a producer sends.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField(RECORD_ID, T.LongType()),
        T.StructField(FIELD_ID, T.LongType()),
        T.StructField(OBSERVED_AT, T.TimestampType()),
        T.StructField(REGION, T.StringType()),
        T.StructField(SOIL, T.StringType()),
        T.StructField(CROP, T.StringType()),
        T.StructField(RAIN, T.DoubleType()),
        T.StructField(TEMP, T.DoubleType()),
        T.StructField(FERT, T.StringType()),
        T.StructField(IRR, T.StringType()),
        T.StructField(WEATHER, T.StringType()),
        T.StructField(DAYS, T.IntegerType()),
        T.StructField(YIELD, T.DoubleType()),
    ]
)
MESSAGE_FIELDS = tuple(f.name for f in MESSAGE_SCHEMA.fields)

# The topic as a table: broker position, partition, receive time and body.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Columns of an uploaded CSV file, in header order, with their declared types.
UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField(RECORD_ID, T.LongType()),
        T.StructField(OBSERVED_AT, T.TimestampType()),
        T.StructField(REGION, T.StringType()),
        T.StructField(SOIL, T.StringType()),
        T.StructField(CROP, T.StringType()),
        T.StructField(RAIN, T.DoubleType()),
        T.StructField(TEMP, T.DoubleType()),
        T.StructField(FERT, T.StringType()),
        T.StructField(IRR, T.StringType()),
        T.StructField(WEATHER, T.StringType()),
        T.StructField(DAYS, T.IntegerType()),
        T.StructField(YIELD, T.DoubleType()),
    ]
)

# Text values that mean "missing" in uploaded CSV files.
CSV_NULL_TOKENS = ("", "NA", "null", "N/A")

# Storage name -> dashboard (exploration) name.
EXPLORATION_NAMES = {
    CROP: "Crop_Type",
    TEMP: "Temperature_C",
    YIELD: "Yield_Tons_ha",
}
# The dashboard also calls the observation time "Date".
DASHBOARD_NAMES = {**EXPLORATION_NAMES, OBSERVED_AT: "Date"}

D_DATE = "Date"
D_CROP = "Crop_Type"
D_TEMP = "Temperature_C"
D_YIELD = "Yield_Tons_ha"

# Model inputs: one-hot blocks in this order, then the numeric columns.
MODEL_CATEGORIES = (REGION, SOIL, CROP, WEATHER)
MODEL_NUMERICS = (RAIN, TEMP, DAYS, FERT, IRR)
MODEL_FEATURES = MODEL_CATEGORIES + MODEL_NUMERICS

# Values a what-if request gets when it leaves an optional input out.
REQUEST_DEFAULTS = {
    WEATHER: "Sunny",
    SOIL: "Loamy",
    DAYS: 90,
    FERT: 1.0,
    IRR: 1.0,
}
# Prediction given without a model, only when the caller opts in.
FALLBACK_PREDICTION = 4.25

# Stand-in weather when a city has no usable reading.
DEFAULT_TEMPERATURE_C = 26.0
DEFAULT_HUMIDITY_PCT = 60.0
