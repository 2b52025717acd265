"""Source system codes and constants shared by the jobs."""

from datetime import date

# Default run date. Jobs never read the system clock.
RUN_DATE = date(2024, 12, 4)

# The two sales systems, as named in the `source` columns.
LEGACY_SOURCE = "KGEN"
CRM_SOURCE = "SFDC"

# Billing journal logical accounts and charge activity types.
RECEIVABLE = "AR"
UNBILLED = "UNBILLED"
TAX_LIABILITY = "TAX-LIAB"
CHARGE_ACTIVITIES = ("CHGR", "CHGW")

# Journal attributes used to match ledger rules. A line missing a required one matches no rule.
RULE_ATTRIBUTES = (
    "acnt_type",
    "acnt_sub_type",
    "charging_type",
    "payment_method",
    "reason_code",
    "deposit_bank",
    "business_entity",
    "section_category",
    "product_type",
    "channel_code",
)
REQUIRED_ATTRIBUTES = ("acnt_type", "acnt_sub_type")

# Product types: all print, the annual print directory, digital, and types the subledger defers.
PRINT_TYPES = ("B", "M", "W", "Y")
DIRECTORY_TYPE = "Y"
DIGITAL_TYPE = "V"
DEFERRED_TYPES = ("V", "R", "H", "S")

# Subledger books for billing data and for allocated contract revenue.
BILLING_BOOK = "STD"
CONTRACT_BOOK = "ASC606_ME"
CONTRACT_BOOK_NO = 5

# Subledger account types, in addition to RECEIVABLE.
DEFERRED_REVENUE = "DR"
SALES = "SALES"

# Schedule line statuses.
PENDING = "P"
HELD = "H"
POSTED = "JE"

# Deferred revenue accounts whose net balance is an order's contract asset or liability.
POSITION_ACCOUNTS = (
    "DS810-23410-9000-999999-00000-000000000000000",
    "DS810-23435-9000-000000-00000-000000000000000",
)

# Report placeholders for a missing location or party, and for a line with no ledger account.
UNKNOWN = "UNK"
UNASSIGNED = "UNASSIGNED"
