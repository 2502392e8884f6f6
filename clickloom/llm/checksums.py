"""Validators for checksums embedded in credentials."""

from __future__ import annotations

import zlib
from string import ascii_lowercase, ascii_uppercase, digits

_BASE62 = digits + ascii_uppercase + ascii_lowercase
_CRC_DIGITS = 6


def has_crc32_suffix(token: str) -> bool:
    """Check that ``prefix_body`` ends with the CRC-32 of its random part in six base-62 digits."""
    body = token.partition("_")[2]
    expected_crc = 0
    for digit in body[-_CRC_DIGITS:]:
        expected_crc = expected_crc * len(_BASE62) + _BASE62.index(digit)
    return expected_crc == zlib.crc32(body[:-_CRC_DIGITS].encode())


def passes_luhn(number: str) -> bool:
    """Check that a payment card number has a valid Luhn check digit."""
    reversed_digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    return (sum(reversed_digits[::2]) + sum(doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Check that an IBAN has valid mod-97 check digits."""
    iban = account.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
