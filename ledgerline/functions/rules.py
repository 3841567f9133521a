"""Rule tables of the event service. They are plain data so jobs can override them."""

from __future__ import annotations

# Key spellings folded into each canonical field; the earliest spelling in a
# tuple wins when several are present.
FIELD_ALIASES: dict[str, tuple[str, ...]] = {
    "event_type": ("eventType", "event_type", "type"),
    "data": ("body", "data", "payload"),
    "source_timestamp": ("created_at", "timestamp", "ts"),
    "source": ("origin", "source"),
    "event_id": ("eventId", "event_id", "id"),
}

ALIAS_KEYS: tuple[str, ...] = tuple(k for keys in FIELD_ALIASES.values() for k in keys)

# Normalized types that are noise and never processed.
NOISE_TYPES: tuple[str, ...] = ("heartbeat", "ping", "health_check", "test_event")

# Category by type prefix, tested in this order; anything else is "general".
CATEGORY_PREFIXES: tuple[tuple[str, str], ...] = (
    ("user", "user_activity"),
    ("order", "commerce"),
    ("payment", "commerce"),
    ("system", "infrastructure"),
    ("alert", "monitoring"),
    ("error", "monitoring"),
    ("log", "observability"),
)
DEFAULT_CATEGORY = "general"

# Priority by type prefix: high prefixes are tested before low ones.
HIGH_PRIORITY_PREFIXES: tuple[str, ...] = ("error", "alert", "payment_failed", "system_critical")
LOW_PRIORITY_PREFIXES: tuple[str, ...] = ("log", "analytics", "user_pageview")

# Keys left out of the content fingerprint, so resends that only add a retry
# counter or restamp the event count as the same content.
FINGERPRINT_EXCLUDED_KEYS: tuple[str, ...] = ("retry_count", "timestamp")

# Fields that must be present after normalization.
REQUIRED_FIELDS: tuple[str, ...] = ("event_type", "processed_at")
VALIDATION_MESSAGE_PREFIX = "Transformed event missing required fields: "

# Upper bounds, in seconds, of the latency histogram buckets (plus +Inf).
LATENCY_BOUNDS: tuple[float, ...] = (0.001, 0.005, 0.01, 0.05, 0.1, 0.5, 1.0, 5.0, 10.0)
LATENCY_BOUND_LABELS: tuple[str, ...] = ("0.001", "0.005", "0.01", "0.05", "0.1", "0.5", "1", "5", "10", "+Inf")

DEDUP_TTL_SECONDS = 86_400
MAX_RETRIES = 3
BACKOFF_CAP_SECONDS = 30
SCRAPE_SECONDS = 15

ERROR_TRANSFORMATION = "transformation_error"
ERROR_PROCESSING = "processing_error"

OUTCOMES: tuple[str, ...] = ("duplicate", "filtered", "failed", "processed")
