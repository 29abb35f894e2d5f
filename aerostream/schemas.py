"""Declared schemas of the inputs and outputs.  Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The broker record shape: what a Kafka source yields and what topic dumps hold.
RECORD_FIELDS = ["key", "value", "topic", "partition", "offset", "timestamp"]
POSITION = ["topic", "partition", "offset"]


def record_schema(value_type: T.DataType = T.StringType()) -> T.StructType:
    return T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", value_type),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ])


# Epoch-second flights (the delay report's input).
EPOCH_FLIGHT_TEXT = ["flight", "aircraft", "airline", "origin", "status"]
EPOCH_FLIGHT_TIMES = ["scheduledDepartureGMT", "scheduledArrivalGMT", "arrivalGMT"]
EPOCH_FLIGHT_FIELDS = EPOCH_FLIGHT_TEXT + EPOCH_FLIGHT_TIMES

# Text-time flights held in JSON-array files.
SCHEDULE_FLIGHT_FIELDS = EPOCH_FLIGHT_FIELDS

# Itinerary flights, sixteen declared columns.
ITINERARY_TYPES = {
    "flightNumber": "string", "airline": "string", "departureAirport": "string",
    "departureCity": "string", "departureCountry": "string",
    "departureDateTime": "timestamp_ntz", "arrivalAirport": "string",
    "arrivalCity": "string", "arrivalCountry": "string",
    "arrivalDateTime": "timestamp_ntz", "aircraftModel": "string",
    "aircraftCapacity": "int", "statusDescription": "string",
    "statusReason": "string", "statusNewArrivalTime": "timestamp_ntz",
    "weatherId": "int",
}

# Weather reports, eleven declared columns.
WEATHER_TYPES = {
    "id": "int", "main": "string", "sunrise": "timestamp_ntz",
    "sunset": "timestamp_ntz", "temperature": "float",
    "perceivedTemperature": "float", "pressure": "float", "humidity": "float",
    "visibility": "float", "windSpeed": "float", "windDegree": "float",
}

# The fifteen columns of the weather-enriched flight sink, in sink order.
WEATHER_WINDOW_DDL = "window_start TIMESTAMP_NTZ, mainWeather STRING, flights BIGINT, delayed BIGINT, mean_delay DOUBLE"
ENRICHED_FLIGHT_DDL = (
    "flightNumber STRING, airline STRING, departureCity STRING, "
    "departureAirport STRING, arrivalCity STRING, arrivalAirport STRING, "
    "departureTime TIMESTAMP_NTZ, statusNewArrivalTime TIMESTAMP_NTZ, "
    "statusDescription STRING, mainWeather STRING, temperature FLOAT, "
    "humidity FLOAT, visibility FLOAT, windSpeed FLOAT, windDegree FLOAT")

# Strictly decoded messages.
MESSAGE_FIELDS = ["message", "version"]
