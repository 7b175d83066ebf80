"""Warehouse layer names. Each layer is a separate directory and a database name in SQL."""

# Source rows, typed but otherwise unchanged.
STAGING = "staging"
# Deduplicated rows that satisfy all constraints, plus a quarantine for those that do not.
RAW = "raw"
# Individual tables, deduplicated by key but not validated.
KEYED = "keyed"
# Data marts.
ANALYTICS = "analytics"
# The daily mart maintained from the change feed, with its underlying orders.
INCREMENTAL = "incremental"
# Recurring reports.
REPORTS = "reports"
# Datasets loaded by dashboards.
DASHBOARDS = "dashboards"
# Audiences, offers and control groups.
CAMPAIGNS = "campaigns"
# Sketches and thresholds reused by later queries.
SUMMARIES = "summaries"
# Fitted models and their predictions.
MODELS = "models"


def live_layer_name(table: str) -> str:
    """Return the name of a live table's layer, which also holds its state and checkpoint."""
    return f"live_{table}"
