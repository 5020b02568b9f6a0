"""Names, codes and defaults of the published event contracts.

These values must match what producers and consumers on the topics expect,
so they are stated here once and imported everywhere else.
"""

# Topics of the event bus, one per event family.
TOPIC_READINGS = "telemetry.readings.v1"
TOPIC_FORECASTS = "weather.forecasts.v1"
TOPIC_DECISIONS = "irrigation.decisions.v1"
TOPIC_IRRIGATION = "irrigation.events.v1"
TOPIC_ZONES = "zone.events.v1"
TOPIC_SLA = "alerts.sla.v1"
ALL_TOPICS = (TOPIC_READINGS, TOPIC_FORECASTS, TOPIC_DECISIONS, TOPIC_IRRIGATION, TOPIC_ZONES)

# Event types of the contracts.
SOIL_READING = "SoilReadingRegistered"
WEATHER_FORECAST = "WeatherForecastUpdated"
DECISION = "IrrigationDecisionCalculated"
STARTED = "IrrigationStarted"
REJECTED = "IrrigationRejected"
FINISHED = "IrrigationFinished"
ZONE_REGISTERED = "ZoneRegistered"
SLA_LIMITS_UPDATED = "ZoneSlaLimitsUpdated"
SLA_BREACHED = "SlaBreached"
CONTRACT_EVENT_TYPES = (SOIL_READING, WEATHER_FORECAST, DECISION, STARTED, REJECTED,
                        FINISHED, ZONE_REGISTERED, SLA_LIMITS_UPDATED)

# Keys of each event type's payload, all of them required.
PAYLOAD_KEYS = {
    SOIL_READING: ("sensorId", "zoneId", "soilMoisturePercent", "soilTemperatureCelsius", "measuredAt"),
    WEATHER_FORECAST: ("zoneId", "rainProbabilityPercent", "forecastTemperatureCelsius", "forecastWindowHours", "source"),
    DECISION: ("zoneId", "decision", "windowStart", "windowEnd", "averageSoilMoisturePercent", "rainProbabilityPercent",
               "confidenceScore", "modelVersion"),
    STARTED: ("zoneId", "cycleId", "startedAt"),
    REJECTED: ("zoneId", "reason", "rejectedAt"),
    FINISHED: ("zoneId", "cycleId", "finishedAt", "durationSeconds"),
    ZONE_REGISTERED: ("zoneId", "name", "hectares", "cropType", "soilType"),
    SLA_LIMITS_UPDATED: ("zoneId", "minSoilMoisturePercent", "maxSoilMoisturePercent"),
}

# What the values of payload keys are, by the keys' names; other values are texts.
NUMBER_KEYS = "(Percent|Celsius|Hours|Score|Seconds)$|^hectares$"
TIME_KEYS = "(At|Start|End)$"

# Topic that each event type is published to.
TOPIC_OF_EVENT_TYPE = {
    SOIL_READING: TOPIC_READINGS,
    WEATHER_FORECAST: TOPIC_FORECASTS,
    DECISION: TOPIC_DECISIONS,
    STARTED: TOPIC_IRRIGATION,
    REJECTED: TOPIC_IRRIGATION,
    FINISHED: TOPIC_IRRIGATION,
    ZONE_REGISTERED: TOPIC_ZONES,
    SLA_LIMITS_UPDATED: TOPIC_ZONES,
    SLA_BREACHED: TOPIC_SLA,
}

EVENT_VERSION = 1

# Producer names written into envelopes.
PRODUCER_INGESTION = "telemetry-ingestion"
PRODUCER_PREDICTION = "irrigation-prediction"
PRODUCER_FARM = "farm-management"

# Forecast source name written into forecast payloads.
FORECAST_SOURCE = "open-meteo"

# Reading rejection reasons, in the order the rules are applied.
INVALID_JSON = "INVALID_JSON"
INVALID_TIMESTAMP = "INVALID_TIMESTAMP"
MISSING_SENSOR_ID = "MISSING_SENSOR_ID"
MISSING_ZONE_ID = "MISSING_ZONE_ID"
MOISTURE_OUT_OF_RANGE = "MOISTURE_OUT_OF_RANGE"
TEMPERATURE_IMPLAUSIBLE = "TEMPERATURE_IMPLAUSIBLE"

# Plausible ranges of a reading, both ends allowed.
MOISTURE_MIN, MOISTURE_MAX = 0.0, 100.0
TEMPERATURE_MIN, TEMPERATURE_MAX = -10.0, 60.0

# Forecast reply failure reasons.
HTTP_STATUS = "HTTP_STATUS"
MALFORMED = "MALFORMED"
EMPTY = "EMPTY"
SHORT_RAIN = "SHORT_RAIN"
DEFAULT_FORECAST_HOURS = 12

# Decisions and their model defaults.
START_IRRIGATION = "START_IRRIGATION"
SKIP_IRRIGATION = "SKIP_IRRIGATION"
MOISTURE_THRESHOLD = 35.0
RAIN_THRESHOLD = 60
CONFIDENCE_SKIP_MOISTURE = 0.9
CONFIDENCE_SKIP_RAIN = 0.7
CONFIDENCE_START = 0.8
MODEL_VERSION = "v1"

# Window defaults of the decision service, in seconds.
WINDOW_SIZE_SECONDS = 300
WINDOW_SLIDE_SECONDS = 60

# Approval rejection reasons, maintenance outranks volume.
ZONE_UNDER_MAINTENANCE = "ZONE_UNDER_MAINTENANCE"
RESERVOIR_INSUFFICIENT_VOLUME = "RESERVOIR_INSUFFICIENT_VOLUME"

# Topic-log parse reasons.
NULL_VALUE = "NULL_VALUE"
MALFORMED_JSON = "MALFORMED_JSON"
MISSING_FIELD = "MISSING_FIELD"
UNKNOWN_EVENT_TYPE = "UNKNOWN_EVENT_TYPE"
UNSUPPORTED_VERSION = "UNSUPPORTED_VERSION"
INVALID_PAYLOAD = "INVALID_PAYLOAD"

# Expected header of sensor replay CSV files.
CSV_HEADER = "sensorId,zoneId,soilMoisturePercent,soilTemperatureCelsius,_passoSimulado"
WRONG_HEADER = "WRONG_HEADER"
BAD_NUMBER = "BAD_NUMBER"

# Wire format of timestamps: RFC 3339 UTC with whole seconds.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
