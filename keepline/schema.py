"""The customer data model: column roles and input table schemas."""

KEY = "customerid"
CHURN = "churn"

# Churn column values for churned and retained customers, and the class names used in reports.
LEFT, STAYED = "Yes", "No"
CLASS_NAMES = ("No Churn", "Churn")

# Customer fields in source order, with their raw layer types.
CUSTOMER_FIELDS = {
    "customerid": "string",
    "gender": "string",
    "partner": "string",
    "dependents": "string",
    "tenure": "string",
    "contract": "string",
    "paymentmethod": "string",
    "monthlycharges": "double",
    "totalcharges": "string",
    "churn": "string",
    "internetplan": "string",
    "servicearea": "string",
    "paperless": "boolean",
    "supportcalls": "bigint",
}
CUSTOMER_COLUMNS = tuple(CUSTOMER_FIELDS)

# Cleaning casts tenure and totalcharges, and derives tenure_group.
PROCESSED_FIELDS = {
    **CUSTOMER_FIELDS,
    "tenure": "int",
    "totalcharges": "double",
    "tenure_group": "string",
}
PROCESSED_COLUMNS = tuple(PROCESSED_FIELDS)

# Processed columns used as model features.
NUMERIC_COLUMNS = (
    "tenure",
    "monthlycharges",
    "totalcharges",
    "paperless",
    "supportcalls",
)
CATEGORICAL_COLUMNS = (
    "gender",
    "partner",
    "dependents",
    "contract",
    "paymentmethod",
    "internetplan",
    "servicearea",
    "tenure_group",
)

# The ID, the label and the lineage metadata added by jobs are never used as features.
NON_FEATURE_COLUMNS = (
    KEY,
    CHURN,
    "path",
    "line_no",
    "load_no",
    "update_id",
    "run_no",
    "note",
)

# Sort keys for selecting a customer's latest record; the log ID breaks timestamp ties.
UPDATE_ORDER = ("changed_at", "update_id")
SCORE_ORDER = ("scored_at", "score_id")

CUSTOMER_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in CUSTOMER_FIELDS.items()
)
PROCESSED_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in PROCESSED_FIELDS.items()
)
UPDATE_SCHEMA = f"update_id bigint, changed_at timestamp, landed_at timestamp, {CUSTOMER_SCHEMA}, note string"
SCORE_LOG_SCHEMA = "score_id bigint, customerid string, model string, scored_at timestamp, score double, label int"
UPLOAD_SCHEMA = "path string, landed_at timestamp, content string"
CHANNEL_LINE_SCHEMA = "line_id bigint, channel string, line string"
TREE_NODE_SCHEMA = "tree_no bigint, node_no bigint, feature string, threshold double, missing_left boolean, node_value double"
