"""Detection rules for published credential formats, and validators for their checksums."""

import base64
import hashlib
import json
import re
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

# Encoding alphabets and the generator coefficients for the Bech32 checksum.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of secret.

    ``pattern`` is matched only at offsets where one of the ``keywords`` starts (case-insensitive).
    A rule without keywords sets ``alphabet`` instead, and is matched at the start of each run of at
    least ``min_length`` of those characters. A match is discarded if its ``value`` group, or the
    full match if there is no such group, is shorter than ``min_length`` or fails ``check``.
    """

    kind: str
    pattern: str
    keywords: tuple[str, ...] = ()
    alphabet: str = ""
    min_length: int = 1
    check: Callable[[str], bool] | None = None

    def __post_init__(self):
        trigger_chars = "".join(self.keywords) + self.alphabet
        if bool(self.keywords) == bool(self.alphabet) or not trigger_chars.isascii():
            raise ValueError(
                f"{self.kind} needs either keywords or an alphabet, in ASCII"
            )

    def accepts(self, match: re.Match) -> bool:
        """Return whether a match meets the minimum length and passes the optional check."""
        value = match.groupdict().get("value") or match[0]
        return len(value) >= self.min_length and (
            self.check is None or self.check(value)
        )


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def ends_in_crc32(token: str) -> bool:
    """Return whether the last six characters are the Base62-encoded CRC-32 of the rest."""
    return zlib.crc32(token[:-6].encode()) == _decode_base_n(token[-6:], BASE62)


def is_base58_checked(key: str) -> bool:
    """Return whether a key ends in a valid Base58Check checksum (four bytes of double SHA-256)."""
    number = _decode_base_n(key, BASE58)
    decoded = number.to_bytes((number.bit_length() + 7) // 8)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def is_bech32(key: str) -> bool:
    """Return whether a key has a valid Bech32 checksum."""
    prefix, _, data = key.lower().rpartition("1")
    expanded_prefix = [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
    ]
    checksum = 1
    for value in [*expanded_prefix, *map(BECH32.index, data)]:
        top_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(_BECH32_GENERATOR):
            checksum ^= coefficient * (top_bits >> bit & 1)
    return checksum == 1


def has_signed_header(token: str) -> bool:
    """Return whether a JWT's header decodes to JSON containing ``alg``."""
    try:
        return "alg" in json.loads(
            base64.urlsafe_b64decode(token.partition(".")[0] + "==")
        )
    except (ValueError, RecursionError):
        return False


# Generic patterns: credential assignments, access key IDs and long hexadecimal strings.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", ("AKIA",), min_length=20),
    Rule("hex", r"[0-9a-f]+", alphabet="0123456789abcdef", min_length=24),
)

# Credential formats documented by their issuers.
ISSUER_RULES = (
    Rule(
        "github_token",
        r"\bgh[pousr]_(?P<value>[A-Za-z0-9]{36})\b",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        check=ends_in_crc32,
    ),
    Rule(
        "npm_token",
        r"\bnpm_(?P<value>[A-Za-z0-9]{36})\b",
        ("npm_",),
        check=ends_in_crc32,
    ),
    Rule(
        "wallet_key",
        rf"\b[xyz]prv[{BASE58}]{{107}}\b",
        ("xprv", "yprv", "zprv"),
        check=is_base58_checked,
    ),
    Rule(
        "age_key",
        rf"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}\b",
        ("AGE-SECRET-KEY-1",),
        check=is_bech32,
    ),
    Rule(
        "web_token",
        r"(?<![\w-])eyJ[\w-]++\.[\w-]++\.[\w-]++",
        ("eyJ",),
        check=has_signed_header,
    ),
    Rule("slack_token", r"\bxox[abp]-[A-Za-z0-9-]{20,}", ("xoxa-", "xoxb-", "xoxp-")),
    Rule("stripe_key", r"\b[sr]k_live_[A-Za-z0-9]{24,}", ("sk_live_", "rk_live_")),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]++@", ("://",)),
    Rule(
        "private_key",
        r"-----BEGIN ([A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\s\\]++"
        r"-----END ([A-Z]+ )?PRIVATE KEY-----",
        ("-----BEGIN ",),
    ),
)

DEFAULT_RULES = GENERIC_RULES + ISSUER_RULES
