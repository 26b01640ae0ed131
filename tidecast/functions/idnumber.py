"""Resident ID numbers: validation and migration from 15 to 18 characters.

An 18-character number is 6 digits of region, an 8-digit birth date
(yyyyMMdd), a 3-digit sequence and a check character. The 15-character form
has a 6-digit birth date (yyMMdd, read as 19yy) and no check character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid first two digits (province codes): 11-15, 21-23, 31-37, 41-46, 50-54,
# 61-65, 71, 81, 82 and 91.
REGION_CODES = [
    "11", "12", "13", "14", "15",
    "21", "22", "23",
    "31", "32", "33", "34", "35", "36", "37",
    "41", "42", "43", "44", "45", "46",
    "50", "51", "52", "53", "54",
    "61", "62", "63", "64", "65",
    "71", "81", "82", "91",
]

# Weights of the first 17 digits in the checksum.
CHECK_WEIGHTS = [7, 9, 10, 5, 8, 4, 2, 1, 6, 3, 7, 9, 10, 5, 8, 4, 2]

# Check character indexed by (weighted sum mod 11).
CHECK_CHARS = "10X98765432"


def check_char(first17: Column) -> Column:
    """Check character of 17 digits (upper-case X), as a 1-character string."""
    total = None
    for i, weight in enumerate(CHECK_WEIGHTS):
        term = F.substring(first17, i + 1, 1).cast("int") * F.lit(weight)
        total = term if total is None else total + term
    return F.substring(F.lit(CHECK_CHARS), (total % 11) + 1, 1)


def birth_date_text(id_number: Column) -> Column:
    """The yyyyMMdd birth date: characters 7-14, or '19' + characters 7-12."""
    return F.when(F.length(id_number) == 18, F.substring(id_number, 7, 8)).otherwise(
        F.concat(F.lit("19"), F.substring(id_number, 7, 6)))


def invalid_reason(id_number: Column) -> Column:
    """First failed check ('length', 'format', 'region', 'date', 'checksum') or NULL."""
    n = F.length(id_number)
    well_formed = F.when(n == 18, id_number.rlike(r"^[0-9]{17}[0-9Xx]$")).otherwise(
        id_number.rlike(r"^[0-9]{15}$"))
    real_date = F.try_to_timestamp(birth_date_text(id_number), F.lit("yyyyMMdd")).isNotNull()
    check_ok = F.upper(F.substring(id_number, 18, 1)) == check_char(F.substring(id_number, 1, 17))
    return (F.when(id_number.isNull() | ~n.isin(15, 18), F.lit("length"))
            .when(~well_formed, F.lit("format"))
            .when(~F.substring(id_number, 1, 2).isin(REGION_CODES), F.lit("region"))
            .when(~real_date, F.lit("date"))
            .when((n == 18) & ~check_ok, F.lit("checksum")))


def upgrade_to_18(id15: Column) -> Column:
    """18-character form of a valid 15-character number, check 'x' in lower case;
    NULL when the number is invalid."""
    first17 = F.concat(F.substring(id15, 1, 6), F.lit("19"), F.substring(id15, 7, 9))
    check = F.lower(check_char(first17))
    return F.when((F.length(id15) == 15) & invalid_reason(id15).isNull(),
                  F.concat(first17, check))
