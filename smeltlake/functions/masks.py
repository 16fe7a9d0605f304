"""Masking and normalization of email addresses and phone numbers."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    instr,
    length,
    lit,
    regexp_replace,
    right,
    substr,
    substring,
    translate,
    trim,
    when,
)

# Placeholders for the masked part of an email address and a phone number.
EMAIL_MASK = "***"
PHONE_MASK = "XXXXXX"

VISIBLE_EMAIL_CHARS = 2
VISIBLE_PHONE_DIGITS = 4
PHONE_DIGITS = 10


def local_part_length(email: Column) -> Column:
    """Return the number of characters before the `@`."""
    return instr(email, "@") - 1


def digits(text: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def _mask_local_part(email: Column, visible_chars: int) -> Column:
    return concat(
        substring(email, 1, visible_chars),
        lit(EMAIL_MASK),
        substr(email, instr(email, "@")),
    )


def mask_email(email: Column) -> Column:
    """Mask the local part after its first two characters. Shorter local parts are left unmasked."""
    return when(
        local_part_length(email) >= VISIBLE_EMAIL_CHARS,
        _mask_local_part(email, VISIBLE_EMAIL_CHARS),
    ).otherwise(email)


def mask_phone(phone: Column) -> Column:
    """Mask the first six of every ten consecutive digits. Numbers split by separators are left unmasked."""
    pattern = f"[0-9]{{{PHONE_DIGITS - VISIBLE_PHONE_DIGITS}}}([0-9]{{{VISIBLE_PHONE_DIGITS}}})"
    return regexp_replace(phone, pattern, PHONE_MASK + "$1")


def mask_email_strictly(email: Column) -> Column:
    """Mask the local part, keeping its first two characters only if at least one more is masked."""
    can_keep_prefix = local_part_length(email) > VISIBLE_EMAIL_CHARS
    return when(
        can_keep_prefix, _mask_local_part(email, VISIBLE_EMAIL_CHARS)
    ).otherwise(_mask_local_part(email, 0))


def mask_phone_strictly(phone: Column) -> Column:
    """Mask all but the last four digits, regardless of format. Numbers under ten digits are fully masked."""
    visible_digits = coalesce(
        right(normalize_phone(phone), lit(VISIBLE_PHONE_DIGITS)), lit("")
    )
    return when(phone.isNotNull(), concat(lit(PHONE_MASK), visible_digits))


def normalize_email(email: Column) -> Column:
    """Trim surrounding spaces from an email address and lowercase its ASCII letters."""
    return translate(trim(email), string.ascii_uppercase, string.ascii_lowercase)


def normalize_phone(phone: Column) -> Column:
    """Return the last ten digits of a phone number, or null if it has fewer."""
    number = digits(phone)
    return when(length(number) >= PHONE_DIGITS, right(number, lit(PHONE_DIGITS)))
