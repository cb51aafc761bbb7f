"""PII formats: detection patterns, validation and format-preserving pseudonymisation.

Each rewrite function returns the pseudonym for a match, or None if validation fails. Separators are
excluded from the permutation, so differently formatted copies of a value remain linkable.
"""

import ipaddress
import re
import unicodedata
from collections.abc import Callable
from datetime import date
from functools import cache
from typing import NamedTuple

from riskspark.llm.feistel import FeistelCipher

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
MONTHS = (
    "January February March April May June July August September October November December"
).split()


class PiiFormat(NamedTuple):
    kind: str
    pattern: re.Pattern
    rewrite: Callable[[FeistelCipher, re.Match], str | None]


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _rewrite_email(cipher: FeistelCipher, match: re.Match) -> str:
    """Pseudonymise an email address, preserving the TLD and mapping domains consistently."""
    mailbox = _permute_preserving_format(
        cipher, match["mailbox"], "mailbox", _alphabet_for_char
    )
    domain = _permute_preserving_format(
        cipher, match["domain"], "domain", _alphabet_for_char
    )
    return f"{mailbox}@{domain}{match['top']}"


def _rewrite_credential(cipher: FeistelCipher, match: re.Match) -> str | None:
    """Pseudonymise a long alphanumeric secret after an issuer prefix or a label like `token =`.

    The prefix is preserved, and hexadecimal keys remain hexadecimal.
    """
    issuer = match["issuer"]
    secret = match["secret"]
    start = match.start()
    if not (re.search("[0-9]", secret) and re.search("[A-Za-z]", secret)):
        return None
    if not issuer and not _CREDENTIAL_LABEL.search(
        match.string, max(start - 32, 0), start
    ):
        return None
    while True:
        secret = _permute_preserving_format(
            cipher, secret, "credential", _hex_preserving_alphabet
        )
        # Cycle-walk past pseudonyms with an issuer prefix: they would parse differently on restore.
        if issuer or not re.match(_KEY_ISSUERS, secret):
            return issuer + secret


def _rewrite_iban(cipher: FeistelCipher, match: re.Match) -> str | None:
    """Pseudonymise an IBAN, preserving the country code and recomputing the check digits."""
    text = match[0]
    # The match may include a short word or number that follows the IBAN.
    while len(iban := text.replace(" ", "")) >= 15:
        if iban_remainder(iban) == 1:
            country = iban[:2]
            bban = _permute_preserving_format(
                cipher, iban[4:], "iban", _alphabet_for_char
            )
            check_digits = 98 - iban_remainder(f"{country}00{bban}")
            return (
                _fill_template(text, r"\w", f"{country}{check_digits:02d}{bban}")
                + match[0][len(text) :]
            )
        text = text.rpartition(" ")[0]
    return None


def _rewrite_card_number(cipher: FeistelCipher, match: re.Match) -> str | None:
    """Pseudonymise a card number, preserving the first digit and the Luhn remainder.

    16-digit numbers are accepted even with an invalid check digit, since a mistyped card number or
    an account number in the same format still identifies its owner. Other lengths must pass the
    Luhn check and start with 2-6, which excludes timestamps and most product codes.
    """
    digits = _extract_digits(match[0])
    remainder = luhn_remainder(digits)
    if len(digits) != 16 and (remainder or digits[0] not in "23456"):
        return None
    payload = digits[0] + cipher.digits(digits[1:-1], f"card {digits[0]} {remainder}")
    return _fill_template(
        match[0],
        "[0-9]",
        f"{payload}{(remainder - luhn_remainder(payload + '0')) % 10}",
    )


def _rewrite_ssn(cipher: FeistelCipher, match: re.Match) -> str | None:
    def is_valid_ssn(digits: str) -> bool:
        return (
            digits[:3] not in ("000", "666")
            and digits[3:5] != "00"
            and digits[5:] != "0000"
        )

    if not is_valid_ssn(digits := _extract_digits(match[0])):
        return None
    return _fill_template(match[0], "[0-9]", cipher.digits(digits, "ssn", is_valid_ssn))


def _rewrite_phone(cipher: FeistelCipher, match: re.Match) -> str:
    """Pseudonymise a phone number, preserving the trunk prefix or start of the country code."""
    digits = cipher.digits(_extract_digits(match["number"]), "phone")
    return match["prefix"] + _fill_template(match["number"], "[0-9]", digits)


def _rewrite_ipv4(cipher: FeistelCipher, match: re.Match) -> str | None:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets = match[0].split(".")
    if any(int(octet) > 255 for octet in octets):
        return None
    return ".".join(cipher.symbols(octets, _same_width_octets, "ipv4"))


def _rewrite_ipv6(cipher: FeistelCipher, match: re.Match) -> str | None:
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return None
    return _permute_preserving_format(
        cipher, match[0], "ipv6", _hex_preserving_alphabet
    )


def _rewrite_date(cipher: FeistelCipher, match: re.Match) -> str | None:
    """Map a date to a valid date in the same format. The mapping is consistent across formats."""
    day = _try_parse_date(match["year"], match["month"], match["day"])
    if day is None:
        return None
    day = _permute_date(cipher, day, lambda _: True)
    return _format_date_like(match, year=day.year, month=day.month, day=day.day)


def _rewrite_ambiguous_date(cipher: FeistelCipher, match: re.Match) -> str | None:
    """Pseudonymise a date as month-first if possible, otherwise as day-first.

    Day-first pseudonyms have a day above 12, so they remain unambiguous.
    """
    if int(match["month"]) <= 12:
        return _rewrite_date(cipher, match)
    day = _try_parse_date(match["year"], match["day"], match["month"])
    if day is None:
        return None
    day = _permute_date(cipher, day, lambda candidate: candidate.day > 12)
    return _format_date_like(match, year=day.year, month=day.day, day=day.month)


def _try_parse_date(year: str, month: str, day: str) -> date | None:
    month_number = (
        int(month)
        if month.isdigit()
        else [name[:3] for name in MONTHS].index(month[:3]) + 1
    )
    try:
        return date(int(year), month_number, int(day))
    except ValueError:
        return None


def _permute_date(
    cipher: FeistelCipher, day: date, is_valid: Callable[[date], bool]
) -> date:
    def offset_to_date(offset: int) -> date:
        return date.fromordinal(FIRST_DAY.toordinal() + offset)

    n_days = (LAST_DAY - FIRST_DAY).days + 1
    return offset_to_date(
        cipher.number(
            (day - FIRST_DAY).days,
            n_days,
            "date",
            lambda n: is_valid(offset_to_date(n)),
        )
    )


def _format_date_like(match: re.Match, **parts: int) -> str:
    """Substitute `parts` into the matched date, preserving its padding and abbreviation style."""
    original_parts = [match[name] for name in parts]
    all_multi_digit = all(part.isdigit() and len(part) > 1 for part in original_parts)
    width = (
        2 if all_multi_digit or any(part[0] == "0" for part in original_parts) else 1
    )
    text = match[0]
    for name in sorted(parts, key=match.start, reverse=True):
        if match[name].isdigit():
            replacement = str(parts[name]).zfill(width)
        else:
            replacement = MONTHS[parts[name] - 1][
                : None if match[name] in MONTHS else 3
            ]
        start, end = (position - match.start() for position in match.span(name))
        text = text[:start] + replacement + text[end:]
    return text


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _fill_template(template: str, slot_pattern: str, characters: str) -> str:
    replacements = iter(characters)
    return re.sub(slot_pattern, lambda _: next(replacements), template)


def _permute_preserving_format(
    cipher: FeistelCipher, text: str, tweak: str, get_alphabet: Callable[[str], str]
) -> str:
    """Permute text in 64-character chunks, ignoring ASCII case and restoring it afterwards."""
    lowercased = [char.lower() if char.isascii() else char for char in text]
    permuted = []
    for start in range(0, len(lowercased), 64):
        permuted += cipher.symbols(
            lowercased[start : start + 64], get_alphabet, f"{tweak} {start}"
        )
    return "".join(
        char.upper() if "A" <= original <= "Z" else char
        for original, char in zip(text, permuted)
    )


@cache
def _alphabet_for_char(char: str) -> str:
    """Return the characters in the same Unicode category and 128-code-point block as `char`.

    Non-alphanumeric characters map only to themselves.
    """
    if not char.isalnum():
        return char
    block_start = ord(char) // 128 * 128
    category = unicodedata.category(char)
    block_chars = map(chr, range(block_start, block_start + 128))
    return "".join(
        other for other in block_chars if unicodedata.category(other) == category
    )


def _hex_preserving_alphabet(char: str) -> str:
    alphabets = ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", char)
    return next(alphabet for alphabet in alphabets if char in alphabet)


@cache
def _same_width_octets(octet: str) -> list[str]:
    width = len(str(int(octet)))
    return [
        str(value).zfill(len(octet)) for value in range(256) if len(str(value)) == width
    ]


def _compile_with_boundaries(
    pattern: str, lookahead: str = r"(?!\w|[.-][0-9])"
) -> re.Pattern:
    """Compile an ASCII-mode regex that does not match inside a longer word or number."""
    return re.compile(rf"(?<!\w)(?<![0-9][.-])(?:{pattern}){lookahead}", re.ASCII)


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME = f"(?P<month>{'|'.join([*MONTHS, *(name[:3] for name in MONTHS)])})\\.?"
_EMAIL = r"(?<![\w.%+-])(?P<mailbox>[\w.%+-]++)@(?P<domain>(?:[\w-]{1,63}\.){1,16})(?P<top>[^\W\d_]{2,})"
_US_PHONE = r"(?P<prefix>\+1[ .-]?|1\b[ .-]?|)(?P<number>(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})"
_INTERNATIONAL_PHONE = (
    r"(?P<prefix>\+(?:[17]|\d\d))(?P<number>(?:[ .()-]{0,2}\d){7,10}\d{0,3})"
)
# Access key prefixes of common services, and generic labels that precede a credential.
_KEY_ISSUERS = "AIza|AKIA|gh[opsu]_|github_pat_|glpat-|sk-|sk_live_|xox[abps]-"
_CREDENTIAL_LABEL = re.compile(
    r"(?:(?:(?:access|api|private|secret)[ _-]?key|passw(?:or)?d|secret|token)[\"']? *[:=]|bearer )"
    r" *[\"']?\Z",
    re.I,
)
_CREDENTIAL = rf"(?<![\w+/-])(?=[\w+/-]{{16}})(?P<issuer>(?:{_KEY_ISSUERS})?+)(?P<secret>[\w+/-]{{12,}})"

# Earlier formats take precedence when matches overlap.
FORMATS = (
    PiiFormat("email", re.compile(_EMAIL), _rewrite_email),
    PiiFormat("credential", re.compile(_CREDENTIAL, re.ASCII), _rewrite_credential),
    PiiFormat(
        "iban",
        _compile_with_boundaries(
            r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"
        ),
        _rewrite_iban,
    ),
    PiiFormat("phone", _compile_with_boundaries(_US_PHONE), _rewrite_phone),
    PiiFormat("ssn", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _rewrite_ssn),
    PiiFormat(
        "ip", _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _rewrite_ipv4
    ),
    PiiFormat(
        "ip",
        _compile_with_boundaries(
            r"(?<!:)[\dA-Fa-f]{4}(?::[\dA-Fa-f]{0,4}){1,6}:[\dA-Fa-f]{1,4}"
        ),
        _rewrite_ipv6,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(
            rf"{_YEAR}([./-]){_MONTH}\2{_DAY}", r"(?=T\d|(?!\w|[.-]\d))"
        ),
        _rewrite_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_MONTH}([/-]){_DAY}\2{_YEAR}"),
        _rewrite_ambiguous_date,
    ),
    PiiFormat(
        "date", _compile_with_boundaries(rf"{_DAY}\.{_MONTH}\.{_YEAR}"), _rewrite_date
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_MONTH_NAME} {_DAY},? {_YEAR}"),
        _rewrite_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_DAY}\.? {_MONTH_NAME},? {_YEAR}"),
        _rewrite_date,
    ),
    PiiFormat("phone", _compile_with_boundaries(_INTERNATIONAL_PHONE), _rewrite_phone),
    PiiFormat(
        "phone",
        _compile_with_boundaries(
            r"(?P<prefix>0)(?=\d{1,4}[ /-])(?P<number>(?:[ /-]?\d){9,10})"
        ),
        _rewrite_phone,
    ),
    PiiFormat(
        "card", _compile_with_boundaries(r"(?<!\+)\d{13,19}"), _rewrite_card_number
    ),
    PiiFormat(
        "card",
        _compile_with_boundaries(r"\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})"),
        _rewrite_card_number,
    ),
)
