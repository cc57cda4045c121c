"""Column expressions used by the cleaning jobs and reports.

Every function takes and returns a ``Column`` built from Spark's own
expressions, so Catalyst folds them into one projection and whole-stage
code generation runs them without any Python in the hot path.

None of them depends on ``spark.sql.ansi.enabled``: text is parsed with
``try_cast`` or a regular expression first, and out-of-range values are
turned into NULL before a function that could throw sees them. Times are
derived from epoch seconds, so days, hours and formatted text are in UTC
whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC: the range a
# Spark TIMESTAMP can hold.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

# A plain decimal number: optional sign, digits, optional '.' and digits.
PLAIN_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

DELAYED = "order delayed"
ON_TIME = "order on-time"

_SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int_div(numerator: Column, divisor: int) -> Column:
    """Integer division truncating toward zero, like SQL ``div``."""
    return F.call_function("div", numerator, F.lit(divisor))


def seconds_to_timestamp(seconds: Column) -> Column:
    """Whole epoch seconds to TIMESTAMP; NULL outside years 1 to 9999."""
    in_range = seconds.between(F.lit(MIN_EPOCH_SECONDS), F.lit(MAX_EPOCH_SECONDS))
    return F.when(in_range, F.timestamp_seconds(seconds))


def epoch_to_timestamp(text: Column | str) -> Column:
    """Epoch text to TIMESTAMP by the source system's rule.

    Every '.' is deleted, the rest is read as an integer and divided by ten
    (truncated). The rule is exact for the usual 'seconds.tenths' form
    ('1709294802.9' is 2024-03-01 12:06:42 UTC) and deliberately keeps its
    surprise for other forms: whole seconds land in 1975. Empty, junk and
    NULL text give NULL, as do results outside years 1 to 9999.
    """
    digits = F.replace(_col(text), F.lit("."), F.lit(""))
    return seconds_to_timestamp(_int_div(digits.try_cast("bigint"), 10))


def plain_seconds_to_timestamp(text: Column | str) -> Column:
    """Epoch text read as a decimal number of seconds, fraction dropped.

    '1709294802', '1709294802.9' and '1709294802.45' all give
    2024-03-01 12:06:42 UTC. Empty text, text that is not a number and values
    outside years 1 to 9999 (such as milliseconds) give NULL.
    """
    number = _col(text).try_cast("decimal(38,9)")
    in_range = (number > F.lit(MIN_EPOCH_SECONDS - 1)) & (number < F.lit(MAX_EPOCH_SECONDS + 1))
    return F.when(in_range, F.timestamp_seconds(number.cast("bigint")))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP."""
    seconds = F.unix_seconds(_col(ts))
    days = _int_div(seconds - F.pmod(seconds, F.lit(_SECONDS_PER_DAY)), _SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour of day (0-23) of a TIMESTAMP."""
    seconds = F.unix_seconds(_col(ts))
    return _int_div(F.pmod(seconds, F.lit(_SECONDS_PER_DAY)), 3600).cast("int")


def utc_local_time(ts: Column | str) -> Column:
    """The UTC wall-clock time of a TIMESTAMP as TIMESTAMP_NTZ."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(_col(ts)), epoch)


def phone_dashes(phone: Column | str) -> Column:
    """Turn every '.' of a phone number into '-', and change nothing else."""
    return F.translate(_col(phone), ".", "-")


def hash_email(email: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes of the text exactly as sent.

    There is no trimming, case folding or salt, so this pseudonymises
    rather than anonymises: equal emails stay linkable.
    """
    return F.md5(_col(email))


def name_piece(name: Column | str, index: int) -> Column:
    """The piece ``index`` (0-based) of a name split at every single space.

    Empty pieces count, so 'Ada  Park' gives 'Ada', '' and 'Park'; a piece
    past the end is NULL. A leading title therefore shifts the pieces.
    """
    return F.get(F.split(_col(name), " ", -1), index)


def postal_code(address: Column | str) -> Column:
    """The text after the last space (all of it if there is none).

    A trailing space gives an empty code; a newline is not a space.
    """
    return F.substring_index(_col(address), " ", -1)


def order_punctuality(estimated: Column | str, delivered: Column | str) -> Column:
    """'order delayed' when the estimate is at or below the delivery time.

    A delivery exactly on the estimate counts as delayed; a NULL on either
    side counts as on time.
    """
    return F.when(_col(estimated) <= _col(delivered), F.lit(DELAYED)).otherwise(F.lit(ON_TIME))


def zero_failed_amount(status: Column | str, amount: Column | str) -> Column:
    """The amount, or the text '0' when the status is exactly 'Failed'."""
    return F.when(_col(status) == F.lit("Failed"), F.lit("0")).otherwise(_col(amount))


def apply_decline(payment_status: Column | str, order_status: Column | str) -> Column:
    """'Declined' when the payment status is exactly 'Declined'."""
    return F.when(_col(payment_status) == F.lit("Declined"), F.lit("Declined")).otherwise(
        _col(order_status)
    )


def is_plain_decimal(text: Column | str) -> Column:
    """True when the text, ignoring surrounding spaces, is a plain decimal number."""
    return F.coalesce(F.trim(_col(text)).rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))


def plain_decimal(text: Column | str, data_type: str = "decimal(20,2)") -> Column:
    """The number a text spells when it is a plain decimal number, else NULL.

    '12.50', ' 12.5 ' and '-3' are numbers; '$12.50', '12,50', '', 'N/A' and
    NULL are not. Values that do not fit ``data_type`` are NULL as well.
    """
    trimmed = F.trim(_col(text))
    return F.when(is_plain_decimal(text), trimmed.try_cast(data_type))


def valid_score(text: Column | str) -> Column:
    """A rating as DOUBLE when it is a plain decimal number from 1 to 5."""
    value = plain_decimal(text, "double")
    return F.when(value.between(1.0, 5.0), value)
