"""Column names and codes shared by all jobs."""

# Columns of a raw transfer record.
TRANSFER_COLUMNS = (
    "from_acct",
    "from_acct_type",
    "to_acct",
    "to_acct_type",
    "is_self_txn",
    "txn_amt",
    "txn_date",
    "txn_time",
    "currency_type",
    "channel_type",
)

# Event columns, in export order. An event is a transfer from the perspective of a listed account.
EVENT_COLUMNS = (
    "flag",
    "acct",
    "from_acct_type",
    "to_acct_type",
    "is_self_txn",
    "txn_amt",
    "txn_date",
    "txn_time",
    "currency_type",
    "channel_type",
)

# How a transfer relates to a listed account, in tie-break order for equal timestamps.
FLAGS = ("NEXT_LEVEL", "FROM", "TO", "BEFORE_LEVEL")
NEXT_LEVEL, FROM, TO, BEFORE_LEVEL = FLAGS

# The two account lists, and the two sides of a transfer.
LIST_NAMES = ("alert", "candidate")
ALERT, CANDIDATE = LIST_NAMES
PAYER, PAYEE = "payer", "payee"

# Feature groups in feature vector order: the amount, then seven categorical columns.
AMOUNT_GROUP = "txn_amt"
CATEGORY_COLUMNS = (
    "is_self_txn",
    "to_acct_type",
    "from_acct_type",
    "channel_type",
    "currency_type",
    "flag",
    "txn_hour",
)
FEATURE_GROUPS = (AMOUNT_GROUP, *CATEGORY_COLUMNS)

# Transfer attributes of a cleaned event, excluding the timestamp.
EVENT_VALUES = ("amount", *(name for name in CATEGORY_COLUMNS if name != "flag"))

# The placeholder category for missing values, and the CSV tokens that are read as null.
UNKNOWN = "UNK"
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")
