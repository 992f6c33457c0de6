r"""Column expressions for parsing account names of the form `DOMAIN\login`."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower, substring_index, trim, upper, when

SEPARATOR = "\\"
# Default domain for accounts without one, and the prefix of the system accounts that run subscriptions.
UNKNOWN_DOMAIN = "UNKNOWN"
SYSTEM_PREFIX = "nt service"


def normalize_account(column: str) -> Column:
    """Trim and lowercase an account name. The other functions in this module expect normalized input."""
    return lower(trim(column))


def account_domain(account: Column) -> Column:
    """Return the uppercased text before the first backslash, or `UNKNOWN` if the account is null or has none."""
    domain = upper(substring_index(account, SEPARATOR, 1))
    return when(account.contains(SEPARATOR), domain).otherwise(UNKNOWN_DOMAIN)


def account_login(account: Column) -> Column:
    """Return the second backslash-delimited segment, or the whole name if there is no backslash."""
    return substring_index(substring_index(account, SEPARATOR, 2), SEPARATOR, -1)


def is_system_account(account: Column) -> Column:
    """Return whether this is a system account that runs scheduled subscriptions; false for null."""
    return account.startswith(SYSTEM_PREFIX).eqNullSafe(True)


def account_parts(account: Column) -> dict[str, Column]:
    """Return the three silver and gold columns derived from an account name."""
    return {
        "user_name_clean": account_login(account),
        "user_domain": account_domain(account),
        "is_system_account": is_system_account(account),
    }


def human_login() -> Column:
    """Return the login of a silver or gold row, or null for system accounts."""
    return expr("CASE WHEN NOT is_system_account THEN user_name_clean END")
