"""Constants shared by the jobs; each has a parameter that overrides it."""

# Topic that the alert and archive jobs read by default.
ICU_TOPIC = "ICU_room"
# Both room topics the producer writes to.
ROOM_TOPICS = ("ICU_room", "ICC_room")
# Topic the spike job appends alerts to; also the name of the SQL alert table.
ALERT_TOPIC = "ecg_signal_alert"
ALERT_TABLE = "ecg_signal_alert"
ALERT_TYPE = "VOLTAGE_SPIKE"

# Alert rule: a window alerts when abs(max signal) > SPIKE_THRESHOLD.
SPIKE_THRESHOLD = 2.0
ALERT_WINDOW_MS = 10_000
ARCHIVE_WINDOW_MS = 60_000

# The seven payload keys of a reading, in producer order.
READING_FIELDS = (
    "monitor_id",
    "patient_id",
    "room",
    "created",
    "ecg_signal",
    "lead",
    "sampling_rate",
)

# Registered field-list names in the schema_fields table.
READING_SCHEMA = "ecg_reading"
ALERT_SCHEMA = "ecg_alert"

# Archive object naming.
ARCHIVE_LABEL_FORMAT = "yyyy-MM-dd_HH-mm-ss"
CREATED_FORMAT = "yyyy-MM-dd HH:mm:ss"
PATIENT_BUCKET = "ecg-parquet"
MONITOR_BUCKET = "raw-ecg-parquet"
