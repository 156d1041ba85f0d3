"""Column names and types of the raw, staged, flagged, enriched and mart layers."""

from __future__ import annotations

from pyspark.sql import types as T

# The canonical raw header: the 2016 meter export, in its column order.
RAW_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "pickup_longitude", "pickup_latitude", "RatecodeID",
    "store_and_fwd_flag", "dropoff_longitude", "dropoff_latitude", "payment_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount",
]

RAW_TYPES = {
    "VendorID": T.IntegerType(), "tpep_pickup_datetime": T.TimestampNTZType(),
    "tpep_dropoff_datetime": T.TimestampNTZType(), "passenger_count": T.IntegerType(),
    "trip_distance": T.DoubleType(), "pickup_longitude": T.DoubleType(),
    "pickup_latitude": T.DoubleType(), "RatecodeID": T.IntegerType(),
    "store_and_fwd_flag": T.StringType(), "dropoff_longitude": T.DoubleType(),
    "dropoff_latitude": T.DoubleType(), "payment_type": T.IntegerType(),
    "fare_amount": T.DoubleType(), "extra": T.DoubleType(), "mta_tax": T.DoubleType(),
    "tip_amount": T.DoubleType(), "tolls_amount": T.DoubleType(),
    "improvement_surcharge": T.DoubleType(), "total_amount": T.DoubleType(),
}

RAW_SCHEMA = T.StructType([T.StructField(c, RAW_TYPES[c], True) for c in RAW_COLUMNS])

# Live feed messages: two envelope columns, then the raw trip columns.
FEED_SCHEMA = T.StructType(
    [T.StructField("feed_offset", T.LongType(), True),
     T.StructField("received_at", T.TimestampNTZType(), True)] + list(RAW_SCHEMA.fields)
)

INT = "int"
TEXT = "string"
TS = "timestamp"
MONEY = "decimal(10,2)"
COORD = "decimal(10,6)"

# Staged column -> (raw column, kind). Order is the staged column order.
STAGED = [
    ("vendor_id", "VendorID", INT),
    ("rate_code_id", "RatecodeID", INT),
    ("store_and_fwd_flag", "store_and_fwd_flag", TEXT),
    ("pickup_time", "tpep_pickup_datetime", TS),
    ("dropoff_time", "tpep_dropoff_datetime", TS),
    ("passenger_count", "passenger_count", INT),
    ("trip_distance", "trip_distance", MONEY),
    ("pickup_lon", "pickup_longitude", COORD),
    ("pickup_lat", "pickup_latitude", COORD),
    ("dropoff_lon", "dropoff_longitude", COORD),
    ("dropoff_lat", "dropoff_latitude", COORD),
    ("payment_type", "payment_type", INT),
    ("total_amount", "total_amount", MONEY),
    ("fare_amount", "fare_amount", MONEY),
    ("extra", "extra", MONEY),
    ("tip_amount", "tip_amount", MONEY),
    ("tolls_amount", "tolls_amount", MONEY),
    ("mta_tax", "mta_tax", MONEY),
    ("improvement_surcharge", "improvement_surcharge", MONEY),
]

STAGED_COLUMNS = [s for s, _, _ in STAGED]
STAGED_TO_RAW = {s: r for s, r, _ in STAGED}
STAGED_KIND = {s: k for s, _, k in STAGED}

_KIND_TYPE = {
    INT: T.IntegerType(), TEXT: T.StringType(), TS: T.TimestampNTZType(),
    MONEY: T.DecimalType(10, 2), COORD: T.DecimalType(10, 6),
}
STAGED_SCHEMA = T.StructType(
    [T.StructField(s, _KIND_TYPE[k], True) for s, _, k in STAGED]
)

# Rows agreeing on these four columns are the same trip.
DEDUP_KEYS = ["pickup_time", "vendor_id", "trip_distance", "total_amount"]
# The survivor of a key is the smallest row by the other fifteen columns, in staged order.
DEDUP_ORDER = [c for c in STAGED_COLUMNS if c not in DEDUP_KEYS]

MONEY_PARTS = ["fare_amount", "extra", "tip_amount", "tolls_amount", "mta_tax",
               "improvement_surcharge"]

FLAG_COLUMNS = ["is_financial_valid", "is_business_valid", "is_time_valid",
                "is_location_valid"]
FLAGGED_COLUMNS = STAGED_COLUMNS + FLAG_COLUMNS

FEATURE_COLUMNS = ["duracao_minutos", "turno_dia", "faixa_distancia", "is_weekend",
                   "receita_por_minuto", "receita_por_milha"]
ENRICHED_COLUMNS = FLAGGED_COLUMNS + FEATURE_COLUMNS

MART_KEYS = ["data_corrida", "hora_dia", "dia_semana_num", "vendor_id", "payment_type",
             "turno_dia"]
MART_MEASURES = ["total_corridas", "total_passageiros", "distancia_media_milhas",
                 "distancia_total_milhas", "tempo_total_minutos", "receita_total",
                 "ticket_medio", "gorjeta_media", "rentabilidade_media_minuto"]
MART_COLUMNS = MART_KEYS + MART_MEASURES

MART_SCHEMA = T.StructType([
    T.StructField("data_corrida", T.DateType()),
    T.StructField("hora_dia", T.LongType()),
    T.StructField("dia_semana_num", T.LongType()),
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("turno_dia", T.StringType()),
    T.StructField("total_corridas", T.LongType()),
    T.StructField("total_passageiros", T.LongType()),
    T.StructField("distancia_media_milhas", T.DoubleType()),
    T.StructField("distancia_total_milhas", T.DecimalType(38, 2)),
    T.StructField("tempo_total_minutos", T.LongType()),
    T.StructField("receita_total", T.DecimalType(38, 2)),
    T.StructField("ticket_medio", T.DoubleType()),
    T.StructField("gorjeta_media", T.DoubleType()),
    T.StructField("rentabilidade_media_minuto", T.DoubleType()),
])
