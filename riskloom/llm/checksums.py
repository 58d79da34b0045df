"""Validators that reject false-positive identifier matches. Each takes the matched text, including separators."""

import ipaddress
import string

_DOUBLED_DIGIT_SUMS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def is_card_number(text: str) -> bool:
    """Return whether the text has 13 to 19 digits and passes the Luhn check."""
    digits = extract_digits(text)[::-1]
    checksum = sum(digits[::2]) + sum(
        _DOUBLED_DIGIT_SUMS[digit] for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


def is_iban(text: str) -> bool:
    """Return whether the text has 15 to 34 characters, ignoring spaces, and passes the ISO 7064 mod-97 check."""
    compact = text.replace(" ", "")
    if not 15 <= len(compact) <= 34:
        return False
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def is_routing_number(text: str) -> bool:
    """Return whether the nine digits pass the ABA checksum (weights 3, 7, 1, mod 10) and are not all zero."""
    checksum = sum(
        weight * digit
        for weight, digit in zip((3, 7, 1) * 3, extract_digits(text), strict=True)
    )
    return checksum > 0 and checksum % 10 == 0


def is_social_security_number(text: str) -> bool:
    """Return whether the area, group and serial numbers are within the valid SSN ranges."""
    area, group, serial = map(int, text.replace(" ", "-").split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_phone_number(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


def is_ipv4(text: str) -> bool:
    """Return whether every octet is at most 255, ignoring leading zeros."""
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    """Return whether the text is a valid IPv6 address with at least three explicit groups.

    The minimum avoids false positives such as ``a::b`` in source code.
    """
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3


def is_random_looking(text: str) -> bool:
    """Return whether the text resembles a generated key: mixed letters and digits with many distinct characters."""
    return (
        len(extract_digits(text)) >= 2
        and any(map(str.isalpha, text))
        and len(set(text)) >= 10
    )
