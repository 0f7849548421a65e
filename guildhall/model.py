"""The data model: table schemas, declared rules and the seeded lookups.

Every rule the jobs enforce or audit is declared here once: required
columns, character limits, label sets, unique columns and references.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Account badges, in declared order; 'Vanilla Latte' is the default.
BADGES = [
    "The Architect", "Side Quest Hero", "All or Nothing", "Vanilla Latte",
    "Overthinker", "Pixel Perfect", "Void Cat", "Invisible", "Eclipse",
]
# Account statuses, in declared order; 'Active' is the default.
STATUSES = ["Active", "Moon Walking", "Sensory Overload", "Electric"]
# Server security levels, in declared order; 'Level 1' is the default.
SECURITY_LEVELS = ["Level 1", "Level 2"]

# Seeded roles: id, name and permission list, in permission order.
ROLES = [
    (1, "Muted", ["Read"]),
    (2, "Member", ["Read", "Write", "Delete"]),
    (3, "Admin", ["Read", "Write", "Delete", "Ban_Users", "Update_Server_Settings"]),
]
DEFAULT_ROLE_ID = 2
ROLE_NAMES = {rid: name for rid, name, _ in ROLES}
ROLE_IDS = [rid for rid, _, _ in ROLES]

# Seeded gift catalogue: label and price in points, in declared order.
GIFT_PRICES = [
    ("earplugs", "30.00"),
    ("headphones", "150.00"),
    ("dim lights", "30.00"),
    ("fidget spinners", "50.00"),
    ("weighted blanket", "250.00"),
    ("fragrance", "300.00"),
]
GIFT_LABELS = [label for label, _ in GIFT_PRICES]

# Largest magnitude a stored balance (decimal(8,2)) can hold, in cents.
MAX_BALANCE_CENTS = 99_999_999

# Column defaults that apply when a value is not given (null counts as not given).
USER_DEFAULTS = {"badge": "Vanilla Latte", "pfp": "xyz.jpg", "status": "Active"}
SERVER_DEFAULTS = {
    "banner": "server_banner.jpg",
    "icon": "server_icon.jpg",
    "security_level": "Level 1",
}


@dataclass(frozen=True)
class TableSpec:
    """A table's declared schema and rules."""

    name: str
    schema: T.StructType
    key: str
    required: tuple[str, ...] = ()
    limits: dict[str, int] = field(default_factory=dict)
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    dedupe_on: str | None = None


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


L, S, B = T.LongType(), T.StringType(), T.BooleanType()
TS = T.TimestampType()

SPECS: dict[str, TableSpec] = {
    "users": TableSpec(
        "users",
        _schema(("user_id", L), ("username", S), ("password_hash", S), ("display_name", S),
                ("badge", S), ("pfp", S), ("bio", S), ("status", S), ("verified", B)),
        key="user_id",
        required=("username", "password_hash", "verified"),
        limits={"username": 24, "password_hash": 512, "display_name": 24, "pfp": 255, "bio": 500},
        enums={"badge": tuple(BADGES), "status": tuple(STATUSES)},
        unique=("username",),
    ),
    "servers": TableSpec(
        "servers",
        _schema(("server_id", L), ("server_name", S), ("display_name", S), ("banner", S),
                ("icon", S), ("description", S), ("security_level", S)),
        key="server_id",
        required=("server_name", "display_name"),
        limits={"server_name": 24, "display_name": 24, "banner": 255, "icon": 255,
                "description": 500},
        enums={"security_level": tuple(SECURITY_LEVELS)},
        unique=("server_name",),
    ),
    "memberships": TableSpec(
        "memberships",
        _schema(("user_id", L), ("server_id", L), ("role_id", L)),
        key="user_id",
    ),
    "posts": TableSpec(
        "posts",
        _schema(("message_id", L), ("user_id", L), ("server_id", L), ("message", S),
                ("attachment", S), ("sent_at", TS), ("is_deleted", B)),
        key="message_id",
        required=("message",),
        limits={"message": 2000, "attachment": 255},
        dedupe_on="message_id",
    ),
    "direct_messages": TableSpec(
        "direct_messages",
        _schema(("dm_id", L), ("author_id", L), ("receiver_id", L), ("message", S),
                ("attachment", S)),
        key="dm_id",
        required=("message",),
        limits={"message": 2000, "attachment": 255},
    ),
    "friendships": TableSpec(
        "friendships",
        _schema(("edge_id", L), ("user_1_id", L), ("user_2_id", L)),
        key="edge_id",
    ),
    "balances": TableSpec(
        "balances",
        _schema(("balance_id", L), ("user_id", L), ("balance", T.DecimalType(8, 2))),
        key="balance_id",
        required=("balance",),
    ),
    "transfers": TableSpec(
        "transfers",
        _schema(("transfer_id", L), ("sender_id", L), ("receiver_id", L),
                ("amount_sent", T.DecimalType(8, 2))),
        key="transfer_id",
        required=("amount_sent",),
    ),
    "gift_sends": TableSpec(
        "gift_sends",
        _schema(("gift_id", L), ("sender_id", L), ("receiver_id", L), ("gift_type", S)),
        key="gift_id",
        enums={"gift_type": tuple(GIFT_LABELS)},
    ),
    "audit_logs": TableSpec(
        "audit_logs",
        _schema(("audit_id", L), ("message_id", L), ("deleted_of_id", L),
                ("deleted_by_id", L), ("server_id", L)),
        key="audit_id",
    ),
    "requests": TableSpec(
        "requests",
        _schema(("seq", L), ("kind", S), ("user_id", L), ("peer_id", L), ("server_id", L),
                ("message_id", L), ("role_id", L), ("amount", T.DecimalType(12, 3)),
                ("gift_type", S), ("requested_at", TS)),
        key="seq",
        enums={"gift_type": tuple(GIFT_LABELS)},
    ),
    "profile_changes": TableSpec(
        "profile_changes",
        _schema(("change_id", L), ("user_id", L), ("field", S), ("value", S), ("changed_at", TS),
                ("arrived_at", TS)),
        key="change_id",
        dedupe_on="change_id",
    ),
}

# The nineteen declared references: (table, column, target table, target column).
# 'roles' and 'gift_catalogue' are the seeded lookups.
REFERENCES = [
    ("memberships", "user_id", "users", "user_id"),
    ("memberships", "server_id", "servers", "server_id"),
    ("memberships", "role_id", "roles", "id"),
    ("posts", "user_id", "users", "user_id"),
    ("posts", "server_id", "servers", "server_id"),
    ("audit_logs", "message_id", "posts", "message_id"),
    ("audit_logs", "deleted_of_id", "users", "user_id"),
    ("audit_logs", "deleted_by_id", "users", "user_id"),
    ("audit_logs", "server_id", "servers", "server_id"),
    ("direct_messages", "author_id", "users", "user_id"),
    ("direct_messages", "receiver_id", "users", "user_id"),
    ("balances", "user_id", "users", "user_id"),
    ("transfers", "sender_id", "users", "user_id"),
    ("transfers", "receiver_id", "users", "user_id"),
    ("gift_sends", "sender_id", "users", "user_id"),
    ("gift_sends", "receiver_id", "users", "user_id"),
    ("gift_sends", "gift_type", "gift_catalogue", "type"),
    ("friendships", "user_1_id", "users", "user_id"),
    ("friendships", "user_2_id", "users", "user_id"),
]

# Row rules: (table, rule name, column, comparison). A rule fails only when FALSE.
PREDICATES = [
    ("transfers", "positive_amount", "amount_sent > 0"),
    ("friendships", "no_self_friend", "user_1_id <> user_2_id"),
]

COMMAND_TABLES = ("users", "servers", "memberships", "posts", "friendships", "balances",
                  "transfers", "gift_sends", "audit_logs")
