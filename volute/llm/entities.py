"""Detect PII mentions in a text and generate format-preserving surrogates to replace them."""

import hmac
import ipaddress
import random
import re
import string
import unicodedata
from typing import NamedTuple

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "LATIN",
        "female",
    ): "Alice Anna Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Isabel Jane Jennifer "
    "Julia Katharina Laura Linda Lucía Maria Marie Mary María Nathalie Olivia Sarah Sofia Sophie Susan Ursula",
    (
        "LATIN",
        "male",
    ): "Andreas Antonio Carlos Charles Daniel David François George Hans Jacques James Javier John "
    "Joseph José Juan Jürgen Klaus Luis Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William",
    ("CYRILLIC", "female"): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна",
    ("CYRILLIC", "male"): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей",
    ("GREEK", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
    ("GREEK", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}
# Titles, by the gender they indicate.
TITLES = {
    "female": "Frau Madame Miss Mme Mrs Ms Señora Sra",
    "male": "Herr Monsieur Mr Señor Sr",
    "given": "Dr Prof",
}
# The consonants, vowels, female suffix and male suffix used to generate synthetic names, by script.
NAME_PHONEMES = {
    "LATIN": ("bdfgklmnprstv", "aeiou", "na", "ro"),
    "CYRILLIC": ("бвгдклмнпрст", "аеиоу", "ва", "в"),
    "GREEK": ("βγδκλμνπρτ", "αειο", "νη", "νος"),
}
# Access key prefixes used by common services.
ACCESS_KEY_PREFIX_PATTERN = r"AKIA|ASIA|AIza|gh[opsru]_|sk-|sk_live_|xox[abps]-"
# Only each pattern's named group is replaced; a preceding label or phone country code is preserved.
IDENTIFIER_PATTERNS = (
    r"(?P<email>\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})",
    rf"(?P<access_key>(?:{ACCESS_KEY_PREFIX_PATTERN})(?=[a-z_-]{{0,15}}[A-Z0-9])[A-Za-z0-9_-]{{16,}})",
    r"(?i:(?:[a-z]{1,20}_){0,3}(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]key))[\"']?"
    r"(?: ?= ?[\"']?|: ?[\"']|: ?(?=\S{0,63}\d))(?P<secret>[^\s\"',;&]{5,}[^\s\"',;&.])",
    r"(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)",
    r"(?<![0-9]\.)(?P<card>(?:2[2-7]|35|4[0-9]|5[1-5]|6[0245])[0-9]{2}(?:[ -]?[0-9]{4}){3}"
    r"|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})(?![0-9])",
    r"(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9])",
    r"(?<![0-9]\.)(?P<ipv4>[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?!\.?[0-9])",
    r"(?P<ipv6>[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4})(?!\w)",
    r"(?:\+1[ .-]?)?(?P<phone>(?:\([0-9]{3}\)\s?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4})(?![0-9])",
    r"\+(?:[17]|[0-9]{3}(?= )|[0-9]{2})[ .-]?(?P<phone_abroad>\(?[0-9](?:\)?[ .-]?[0-9]){6,11})(?![0-9])",
)
# Separators are ignored when comparing identifiers of these kinds.
_GROUPED_IDENTIFIER_KINDS = ("phone", "card", "ssn", "iban")
_LISTED_ATTEMPTS, _ATTEMPTS_IN_FORMAT = 2, 8

_GENDERS = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names.split()
}
_TITLE_GENDERS = {
    title: gender for gender, titles in TITLES.items() for title in titles.split()
}
_CAPITALS = "".join(letter for letter in map(chr, range(0x2000)) if letter.isupper())
_NAME_PATTERN = (
    rf"[{_CAPITALS}](?:['’][{_CAPITALS}])?[^\W\d_]+(?:-[{_CAPITALS}][^\W\d_]+)?(?!\w)"
)
_TITLE_PATTERN = rf"(?:{'|'.join(_TITLE_GENDERS)})\.? "
_PERSON_PATTERN = re.compile(
    rf"(?<!\w)(?:(?P<title>{_TITLE_PATTERN})(?:{_TITLE_PATTERN})?|(?=(?:{'|'.join(_GENDERS)}) {_NAME_PATTERN}))"
    rf"(?:(?P<given>{_NAME_PATTERN}) )?(?P<surname>{_NAME_PATTERN})"
)
_IDENTIFIER_PATTERN = re.compile(rf"(?<!\w)(?:{'|'.join(IDENTIFIER_PATTERNS)})")
# Matches every text that contains a mention, and is much cheaper than full detection.
PREFILTER_PATTERN = (
    rf"[0-9@=:]|{ACCESS_KEY_PREFIX_PATTERN}|{_TITLE_PATTERN}|(?:{'|'.join(_GENDERS)}) "
)


class Mention(NamedTuple):
    """A PII span. Mentions with equal `kind` and `value` refer to the same entity, regardless of formatting."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping PII mentions in a text, ordered by position.

    A person is detected by a title or a known given name followed by a capitalised word. All other occurrences of their
    given name and surname are then matched too, including in upper case.
    """
    candidates = []
    for match in _IDENTIFIER_PATTERN.finditer(text):
        kind = match.lastgroup.removesuffix("_abroad")
        value = match[match.lastgroup]
        value = (
            re.sub(r"\W", "", value)
            if kind in _GROUPED_IDENTIFIER_KINDS
            else value.lower() if kind in ("email", "ipv6") else value
        )
        if _is_valid(kind, value):
            candidates.append(Mention(*match.span(match.lastgroup), kind, value))

    names = {}
    for match in _PERSON_PATTERN.finditer(text):
        gender = (
            _GENDERS.get(match["given"]) or _TITLE_GENDERS[match["title"].rstrip(". ")]
        )
        for kind, name in (
            (f"{gender}_name", match["given"]),
            ("surname", match["surname"]),
        ):
            for spelling in (name, name.title(), name.upper()) if name else ():
                names.setdefault(spelling, (kind, name.title()))
    if names:
        words = re.finditer(rf"(?<!\w){_NAME_PATTERN}", text)
        candidates += [
            Mention(*word.span(), *names[word[0]]) for word in words if word[0] in names
        ]

    mentions = []
    for mention in sorted(
        candidates, key=lambda mention: (mention.start, -mention.end)
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a surrogate for an entity, deterministic for a given key and attempt number.

    The surrogate preserves script, gender, length and character classes, and has valid check digits. Later attempts
    produce longer values, so an unused surrogate can be found even when the original format is exhausted.
    """
    rng = random.Random(
        hmac.digest(key, f"{kind}\0{value}\0{attempt}".encode(), "sha256")
    )
    extra_length = max(0, attempt + 1 - _ATTEMPTS_IN_FORMAT)
    if kind.endswith("name"):
        return _generate_name(kind.removesuffix("_name"), value, attempt, rng)
    if kind == "email":
        prefix, _, tld = value.rpartition(".")
        return f"{_randomise_characters('x' * extra_length + prefix, rng)}.{tld}"
    if kind == "ipv4" and not extra_length:
        octet_ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
        return ".".join(
            str(rng.choice(octet_ranges[len(octet)])) for octet in value.split(".")
        )
    if kind in ("ipv4", "ipv6") and extra_length:
        return str(
            ipaddress.ip_address(
                rng.getrandbits(32 if kind == "ipv4" and extra_length <= 8 else 128)
            )
        )

    template = value + "0" * extra_length
    if kind == "card":
        digits = value[0] + _randomise_characters(template[2:], rng)
        return digits + str(-_luhn_sum(digits + "0") % 10)
    if kind == "iban":
        account = _randomise_characters(template[4:], rng)
        return (
            f"{value[:2]}{98 - _iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        )
    if kind in ("phone", "ssn"):
        return (
            "0" if value[0] == "0" else rng.choice("2345678")
        ) + _randomise_characters(template[1:], rng)
    prefix_length = (
        re.match(ACCESS_KEY_PREFIX_PATTERN, value).end() if kind == "access_key" else 0
    )
    return value[:prefix_length] + _randomise_characters(template[prefix_length:], rng)


def match_formatting(surrogate: str, kind: str, original: str) -> str:
    """Apply the original mention's separators and casing to a surrogate."""
    if kind in _GROUPED_IDENTIFIER_KINDS:
        characters = iter(surrogate)
        return "".join(
            next(characters) if old.isalnum() else old for old in original
        ) + "".join(characters)
    if kind in ("email", "ipv6"):
        pairs = zip(surrogate, original.ljust(len(surrogate)))
        return "".join(new.upper() if old.isupper() else new for new, old in pairs)
    return (
        surrogate.upper() if kind.endswith("name") and original.isupper() else surrogate
    )


def _is_valid(kind: str, value: str) -> bool:
    """Validate check digits and ranges to reject false positives such as order numbers and version strings."""
    if kind == "card":
        return _luhn_sum(value) % 10 == 0
    if kind == "ipv4":
        return all(int(octet) < 256 for octet in value.split("."))
    if kind == "ipv6":
        return value.count("::") == 1 or value.count(":") == 7
    return kind != "iban" or _iban_remainder(value) == 1


def _generate_name(gender: str, value: str, attempt: int, rng: random.Random) -> str:
    script = _unicode_script(value[0])
    if attempt < _LISTED_ATTEMPTS and (script, gender) in GIVEN_NAMES:
        return rng.choice(GIVEN_NAMES[script, gender].split())
    if script not in NAME_PHONEMES:
        return _randomise_characters(value + value[-1] * attempt, rng)
    consonants, vowels, female_suffix, male_suffix = NAME_PHONEMES[script]
    stem = "".join(
        rng.choice(consonants) + rng.choice(vowels) for _ in range(2 + attempt // 3)
    )
    if gender not in ("female", "male") and script == "LATIN":
        return (stem + rng.choice(consonants)).title()
    # In Cyrillic and Greek surnames, a final vowel indicates the female form.
    is_female = gender == "female" or (gender != "male" and value[-1] in "аяαηυάήύ")
    return (stem + (female_suffix if is_female else male_suffix)).title()


def _randomise_characters(template: str, rng: random.Random) -> str:
    """Randomise each letter and digit, preserving script and case. Hexadecimal input stays hexadecimal."""
    n_letters = 6 if set(template) <= set(string.hexdigits + ":") else 26
    char_classes = (
        string.digits,
        string.ascii_lowercase[:n_letters],
        string.ascii_uppercase[:n_letters],
    )

    def replace(old: str) -> str:
        if old.isascii() or not old.isalnum():
            return rng.choice(
                next(
                    (char_class for char_class in char_classes if old in char_class),
                    old,
                )
            )
        while True:
            # Sample nearby code points to stay in the same alphabet; the full Unicode block includes archaic letters.
            new = chr(ord(old) & ~0xF | rng.getrandbits(4))
            if (_unicode_script(new), unicodedata.category(new)) == (
                _unicode_script(old),
                unicodedata.category(old),
            ):
                return new

    return "".join(map(replace, template))


def _unicode_script(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]


def _luhn_sum(digits: str) -> int:
    return sum(
        sum(divmod(int(digit) * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )


def _iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )
