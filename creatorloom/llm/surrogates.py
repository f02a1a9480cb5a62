"""Generate surrogate values that preserve an entity's type, gender, script and format."""

import hashlib
import hmac
import string
import unicodedata
from collections.abc import Mapping, Sequence

from creatorloom.llm.entities import iban_checksum, luhn_checksum
from creatorloom.llm.names import FEMALE, MALE, SURNAME

# Consonants and vowels for generated names, by script.
LETTERS_BY_SCRIPT = {
    "LATIN": ("bdfghklmnprstv", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу"),
    "GREEK": ("βγδκλμνπρστ", "αειο"),
}
# Endings for generated given names, by script and gender.
NAME_ENDINGS = {
    "LATIN": {FEMALE: ("lina", "nia", "ra"), MALE: ("mund", "rick", "ton")},
    "CYRILLIC": {FEMALE: ("лина", "слава"), MALE: ("мир", "слав")},
    "GREEK": {FEMALE: ("λία", "νίκη"), MALE: ("λής", "νος")},
}
# Gender-specific surname endings, longest first. Surrogates preserve them.
GENDERED_ENDINGS = (
    "dóttir ская ский ová ska ski son ева ина ова ев ин ов ας ης ος ου άς ής".split()
)

# After this many collisions, assume the value space is nearly exhausted and use longer surrogates.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 12
_MAX_NAME_LIST_ATTEMPTS = 2


class SurrogateGenerator:
    """Derives surrogates from a secret key, so a guessed original can't be verified without it."""

    def __init__(self, key: bytes, given_names: Mapping[str, str]):
        self._key = key
        self._given_names = dict(given_names)
        self._listed: dict[tuple[str, str], list[str]] = {}
        for name, gender in sorted(given_names.items()):
            self._listed.setdefault((get_unicode_script(name[0]), gender), []).append(
                name
            )

    def propose(self, entity_type: str, value: str, attempt: int) -> str:
        """Return a surrogate in canonical form. Increment ``attempt`` to retry on a collision."""
        rng = _KeyedRandom(self._key, f"{entity_type}\0{value}\0{attempt}")
        extra_length = max(0, attempt - _MAX_FORMAT_PRESERVING_ATTEMPTS + 1)
        if entity_type == SURNAME:
            ending = next(
                (suffix for suffix in GENDERED_ENDINGS if value.endswith(suffix)), ""
            )
            return _generate_fake_name(value, ending, rng, attempt)
        if entity_type.endswith("_name"):
            script = get_unicode_script(value[0])
            gender = entity_type.removesuffix("_name")
            if (
                attempt < _MAX_NAME_LIST_ATTEMPTS
                and self._given_names.get(value) == gender
            ):
                return rng.pick(self._listed[script, gender])
            endings = NAME_ENDINGS.get(script, {}).get(gender, [""])
            return _generate_fake_name(value, rng.pick(endings), rng, attempt)
        if entity_type == "email":
            local_part, _, host = value.rpartition("@")
            domain, _, tld = host.rpartition(".")
            surrogate_domain = _KeyedRandom(self._key, f"host\0{host}").restyle(domain)
            return f"{rng.restyle(local_part + '0' * extra_length)}@{surrogate_domain}.{tld}"
        if entity_type == "ipv4":
            sizes = [len(part) for part in value.split(".")]
            octet_ranges = [
                range(10 ** (size - 1), min(10**size, 255)) for size in sizes
            ]
            return ".".join(
                str(rng.pick(range(256) if extra_length else octet_range))
                for octet_range in octet_ranges
            )
        return _make_checksum_valid(
            entity_type, value, rng.restyle(value + "0" * extra_length), rng
        )


def match_original_format(original: str, entity_type: str, surrogate: str) -> str:
    """Apply the original mention's separators and case to a surrogate."""
    if entity_type in ("card", "iban", "phone", "ssn"):
        chars = iter(surrogate)
        formatted = [next(chars) if char.isalnum() else char for char in original]
        return "".join([*formatted, *chars])
    return (
        surrogate.upper()
        if original.isupper() and entity_type != "secret"
        else surrogate
    )


def get_unicode_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]


class _KeyedRandom:
    """Deterministic pseudorandom generator seeded with a key and a message."""

    def __init__(self, key: bytes, message: str):
        self._state = hmac.digest(key, message.encode(), "sha256")
        self._throws = 0

    def pick(self, options: Sequence):
        self._throws += 1
        hasher = hashlib.blake2s(
            self._throws.to_bytes(8), key=self._state, digest_size=8
        )
        return options[int.from_bytes(hasher.digest()) % len(options)]

    def restyle(self, value: str) -> str:
        """Randomize letters and digits, preserving the format. Hex values remain valid hex."""
        is_hex = not value.strip(string.hexdigits + ":-") and not value.isalpha()
        return "".join(
            self.pick(_get_replacement_chars(char, is_hex)) for char in value
        )


def _get_replacement_chars(char: str, is_hex: bool) -> Sequence[str]:
    """Return replacement characters of the same script and case. Punctuation maps to itself."""
    if not char.isalnum():
        return char
    if char in string.digits:
        return string.digits
    if char.isascii():
        letters = string.ascii_uppercase if char.isupper() else string.ascii_lowercase
        return letters[:6] if is_hex else letters
    block = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    char_class = (get_unicode_script(char), unicodedata.category(char))
    return [
        other
        for other in block
        if (get_unicode_script(other), unicodedata.category(other)) == char_class
    ]


def _generate_fake_name(
    value: str, ending: str, rng: _KeyedRandom, attempt: int
) -> str:
    extra_length = attempt // 4
    if get_unicode_script(value[0]) not in LETTERS_BY_SCRIPT:
        return rng.restyle(value + value[-1] * extra_length)
    consonants, vowels = LETTERS_BY_SCRIPT[get_unicode_script(value[0])]
    num_syllables = max(2, (len(value) - len(ending)) // 2) + extra_length
    stem = "".join(
        rng.pick(consonants) + rng.pick(vowels) for _ in range(num_syllables)
    )
    starts_with_vowel = unicodedata.normalize("NFD", ending)[:1] in vowels
    return (stem + rng.pick(consonants) * starts_with_vowel + ending).title()


def _make_checksum_valid(
    entity_type: str, value: str, candidate: str, rng: _KeyedRandom
) -> str:
    """Make ``candidate`` valid for its type, preserving the card network and IBAN country code."""
    if entity_type == "card":
        body = value[0] + candidate[1:-1]
        return body + str(-luhn_checksum(body + "0") % 10)
    if entity_type == "iban":
        return f"{value[:2]}{98 - iban_checksum(value[:2] + '00' + candidate[4:]):02}{candidate[4:]}"
    if entity_type in ("phone", "ssn"):
        return (value[0] if value[0] == "0" else rng.pick("2345678")) + candidate[1:]
    return candidate
