"""Personal data replaced by surrogates of the same kind and format.

Every e-mail address, phone number, payment card, bank account, IP address and titled name becomes
another one, chosen by a secret key. A surrogate is the original's place in the list of all
values of its format, moved by a keyed permutation. So equal originals get equal surrogates
in every document (coreference), different ones get different surrogates, no task has to
know what another has seen, and a lost task repeats with the same result.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from ipaddress import IPv6Address
from secrets import token_bytes

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from pulsemart.llm.text import row_slices

#: Letters that replace one another, so that a surrogate can be pronounced and keeps its script.
LETTER_GROUPS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ",
                 "αεηιουω", "βγδζθκλμνξπρστφχψ", "áéíóú", "àèìòù", "äöü", "âêîôû")
_GROUP = {c: group for group in LETTER_GROUPS for c in group}


@lru_cache(maxsize=10_000)
def alphabet(c: str) -> str:
    """The letters or digits that may replace ``c``, given in lower case; none for other signs.

    Letters outside ``LETTER_GROUPS`` are replaced by letters of the same kind from the same 256 code points, which
    keeps the script.
    """
    if c in _GROUP or not c.isalnum():
        return _GROUP.get(c, "")
    page, kind = ord(c) & ~255, unicodedata.category(c)
    near = (chr(i) for i in range(page, page + 256))
    return "".join(x for x in near if x == c or unicodedata.category(x) == kind and x not in _GROUP and x.lower() == x and x.upper().lower() == x)

#: Titles that stand before a person's name, by the gender they tell; None: either.
TITLES = {"Mr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Herr": "m", "Herrn": "m", "Frau": "f", "Monsieur": "m",
          "Madame": "f", "Señor": "m", "Señora": "f", "господин": "m", "госпожа": "f", "Dr": None}
#: Common given names by gender and script.
GIVEN_NAMES = {
    ("m", "latin"): ("Adam", "Carlos", "Daniel", "David", "Felix", "Hans", "Hugo", "James", "Jan", "John", "Jorge", "Juan",
                     "Louis", "Lucas", "Marc", "Mark", "Martin", "Michael", "Paul", "Peter", "Pierre", "Robert", "Thomas"),
    ("f", "latin"): ("Alice", "Anna", "Carmen", "Claire", "Elena", "Emma", "Eva", "Jane", "Julia", "Laura", "Lena", "Linda",
                     "Louise", "Lucia", "Maria", "Marie", "Mary", "Nina", "Nora", "Rosa", "Sarah", "Sofia", "Susan"),
    ("m", "cyrillic"): ("Алексей", "Андрей", "Борис", "Иван", "Михаил", "Николай", "Олег", "Павел", "Сергей"),
    ("f", "cyrillic"): ("Анна", "Вера", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Светлана", "Татьяна"),
}
_LISTED = {name: group for group, names in GIVEN_NAMES.items() for name in names}

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: Words that stand between the names of a person and stay as they are.
PARTICLES = ("al", "bin", "da", "de", "del", "della", "den", "der", "di", "dos", "du", "el", "la", "las", "le", "los", "ten", "ter", "van", "von", "y", "zu")
_WORD = r"[\p{Lu}\p{Lt}\p{Lo}][\p{L}\p{M}]*"
_PART = rf"(?:(?:{'|'.join(PARTICLES)}) +)*(?:\p{{Lu}}\.(?= ?\p{{Lu}})|{_WORD}(?:[-'’]{_WORD})*)"
PATTERNS = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}(?![\w-])"),
    "ip": re.compile(rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\d)"),
    "phone": re.compile(r"(?:(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
                        r"|(?<![\w+])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4})(?!\w)"),
    "card": re.compile(r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?!\w|[.-]\d)"),
    "iban": re.compile(r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    "ipv6": re.compile(r"(?<![\w:.])(?=[0-9A-Fa-f:]*\d)[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
    "name": regex.compile(rf"\b(?P<title>{'|'.join(TITLES)})(?P<gap>\.? +)(?P<name>{_PART}(?: *{_PART})*)"),
}


def luhn_valid(digits: str) -> bool:
    """Whether a number's check digit is right, as on payment cards."""
    double = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (double + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def shift(place: int, size: int, key: bytes, tweak: str) -> int:
    """Another place below ``size``: one step along a keyed round tour of all places.

    Different places move to different ones, and none stays unless ``size`` is 1.
    """
    left = max(1, int(size**0.5)) if size < 1 << 52 else 1 << size.bit_length() // 2
    right = -(-size // left)
    width = size.bit_length() // 8 + 9

    def drawn(turn: int, half: int) -> int:
        text = f"{tweak}\0{size}\0{turn}\0{half}".encode()
        found, wanted = b"", 0
        while len(found) < width:
            found += blake2b(text + bytes([wanted & 255]), key=key).digest()
            wanted += 1
        return int.from_bytes(found[:width], "big")

    def permuted(value: int, back: bool) -> int:
        while True:
            a, b = divmod(value, right)
            for turn in reversed(range(6)) if back else range(6):
                sign = -1 if back else 1
                if turn % 2:
                    b = (b + sign * drawn(turn, a)) % right
                else:
                    a = (a + sign * drawn(turn, b)) % left
            value = a * right + b
            if value < size:
                return value

    return permuted((permuted(place, False) + 1) % size, True)


def respell(text: str, key: bytes, tweak: str, wanted: Callable[[str], bool] = lambda _: True) -> str:
    """``text`` with each letter and digit replaced by one of its group; case and signs stay.

    Texts that differ in more than case get different results. Results that aren't ``wanted`` are passed over;
    ``text`` must be wanted itself, so the others still don't collide.
    """
    text = unicodedata.normalize("NFC", text)  # else an accent could stand apart from its letter
    groups = [alphabet(c.lower()) if len(c.lower()) == 1 else "" for c in text]
    size = 1
    for group in groups:
        size *= len(group) or 1
    fixed = "".join(c.lower() if not group else group[0] for c, group in zip(text, groups))
    place = 0
    for c, group in zip(text, groups):
        place = place * (len(group) or 1) + group.find(c.lower()) * bool(group)
    while True:
        place = shift(place, size, key, tweak + "\0" + fixed)
        rest, result = place, []
        for c, group in zip(reversed(text), reversed(groups)):
            if group:
                rest, at = divmod(rest, len(group))
                c = group[at].upper() if c.isupper() else group[at]
            result.append(c)
        found = "".join(reversed(result))
        if wanted(found):
            return found


def _email(found: str, key: bytes) -> str:
    name, _, host = found.partition("@")
    host, _, top = host.rpartition(".")
    return f"{respell(name, key, 'mail ' + host.lower() + top.lower())}@{respell(host, key, 'host ' + top.lower())}.{top}"


def _ip(found: str, key: bytes) -> str:
    octets = found.split(".")
    kept = 1 if octets[0] in ("10", "127") else 2 if octets[:2] == ["192", "168"] else 0
    network = octets[:kept]
    for octet in octets[kept:]:  # addresses of one network stay in one network
        place = int(octet)
        special = lambda x: not network and x in (0, 10, 127, 192)
        was = special(place)
        place = shift(place, 256, key, "ip " + ".".join(octets[: len(network)]))
        while special(place) != was:
            place = shift(place, 256, key, "ip " + ".".join(octets[: len(network)]))
        network.append(str(place))
    return ".".join(network)


def _spread(digits: str, found: str) -> str:
    """``found`` with its digits replaced in turn."""
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in found)


def _phone(found: str, key: bytes) -> str:
    country = re.match(r"\+\d{1,3}(?=\D)|", found)[0]
    digits = "".join(c for c in found[len(country) :] if c.isdigit())
    return country + _spread(respell(digits, key, "phone " + (country or "+1")), found[len(country) :])


def _card(found: str, key: bytes) -> str:
    digits = "".join(c for c in found if c.isdigit())
    own = respell(digits[1:], key, "card " + digits[0], lambda rest: luhn_valid(digits[0] + rest))
    return _spread(digits[0] + own, found)


def _given_name(name: str, gender: str | None, key: bytes) -> str:
    group = _LISTED.get(name)
    if group:
        names = GIVEN_NAMES[group]
        return names[shift(names.index(name), len(names), key, "given name")]
    # The last letter often tells the gender. A name of the lists is another person's.
    return respell(name[:-1], key, f"given name {name[-1]} {gender}", lambda x: x.capitalize() + name[-1] not in _LISTED) + name[-1]


def iban_check(country: str, account: str) -> str:
    """The two check digits of a bank account."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _iban(found: str, key: bytes) -> str:
    plain = found.replace(" ", "")
    account = respell(plain[4:], key, "iban " + plain[:2])
    left = iter(plain[:2] + iban_check(plain[:2], account) + account)
    return "".join(c if c == " " else next(left) for c in found)


def _ipv6(found: str, key: bytes) -> str:
    digits = [c for c in found if c != ":"]
    moved = f"{shift(int(''.join(digits), 16), 16 ** len(digits), key, 'ipv6 ' + re.sub('[^:]', '0', found)):0{len(digits)}x}"
    left = iter(moved.upper() if found.isupper() else moved)
    return "".join(c if c == ":" else next(left) for c in found)


def name_words(name: str) -> list[tuple[int, int, bool]]:
    """Start, end and whether it is a given name, for each word of a person's name but particles and initials."""
    words = [x.span() for x in regex.finditer(r"[\p{L}\p{M}]+", name) if x[0] not in PARTICLES]
    return [(start, end, len(words) > 1 and (i == 0 or name[start:end] in _LISTED) and i < len(words) - 1) for i, (start, end) in enumerate(words)]


def _name(found: str, key: bytes, gender: str | None) -> str:
    pieces, last = [], 0
    for start, end, given in name_words(found):
        word = found[start:end]
        own = _given_name(word, gender, key) if given and end - start > 1 else respell(word, key, "family name")
        pieces += [found[last:start], own]
        last = end
    return "".join([*pieces, found[last:]])


@lru_cache(maxsize=100_000)
def surrogate(kind: str, found: str, key: bytes, gender: str | None = None) -> str:
    """The replacement of one entity."""
    own = _name(found, key, gender) if kind == "name" else _OTHERS[kind](found, key)
    # What has no letter or digit with an alternative gives way to a keyed word.
    return own if own != found else respell("abababab", key, f"{kind} {found}")


_OTHERS = {"email": _email, "ip": _ip, "phone": _phone, "card": _card, "iban": _iban, "ipv6": _ipv6}


def _valid(kind: str, found: str) -> bool:
    """Whether check digits and format are right, for kinds that have such."""
    if kind == "card":
        return luhn_valid(re.sub(r"\D", "", found))
    if kind == "iban":
        plain = found.replace(" ", "")
        return iban_check(plain[:2], plain[4:]) == plain[2:4]
    if kind == "ipv6":
        try:
            return bool(IPv6Address(found))
        except ValueError:
            return False
    return True


def find_private(text: str) -> list[tuple[str, int, int, str | None]]:
    """Kind, start, end and gender (of names, if the title tells it) of the personal data in
    ``text``, in order and without overlaps; the kinds named first in ``PATTERNS`` go first."""
    taken: list[tuple[str, int, int, str | None]] = []
    for kind, pattern in PATTERNS.items():
        if kind == "email" and "@" not in text:
            continue
        for found in pattern.finditer(text):
            if not _valid(kind, found[0]):
                continue
            start, end = found.span("name") if kind == "name" else found.span()
            taken.append((kind, start, end, TITLES[found["title"]] if kind == "name" else None))
    order = list(PATTERNS)
    taken.sort(key=lambda x: (x[1], order.index(x[0])))
    apart, last = [], 0
    for item in taken:
        if item[1] >= last:
            apart.append(item)
            last = item[2]
    return apart


def private_items(text: str, key: bytes) -> list[dict]:
    """Kind, start, end and surrogate of all personal data in ``text``, in order. Words of a titled name are replaced
    in the same way wherever else the text has them."""
    found = find_private(text)
    items = [{"kind": kind, "start": start, "end": end, "surrogate": surrogate(kind, text[start:end], key, gender)} for kind, start, end, gender in found]
    names: dict[str, str] = {}
    for item in items:
        if item["kind"] == "name":
            name, own = text[item["start"] : item["end"]], item["surrogate"]
            if len(name) == len(own):
                names |= {name[a:b]: own[a:b] for a, b, _ in name_words(name) if b - a > 1}
            else:  # a listed given name may be longer or shorter than its surrogate
                names |= {name[a:b]: own[c:d] for (a, b, _), (c, d, _) in zip(name_words(name), name_words(own)) if b - a > 1}
    if names:
        again = regex.compile(r"(?<![\p{L}\p{M}\d_])(?:" + "|".join(map(re.escape, sorted(names, key=len, reverse=True))) + r")(?![\p{L}\p{M}\d_])")
        taken, place = [(item["start"], item["end"]) for item in items], 0
        for match in again.finditer(text):
            while place < len(taken) and taken[place][1] <= match.start():
                place += 1
            if place == len(taken) or match.end() <= taken[place][0]:
                items.append({"kind": "name", "start": match.start(), "end": match.end(), "surrogate": names[match[0]]})
        items.sort(key=lambda item: item["start"])
    return items


def replace_private(docs: DataFrame, key: str | None, into: str = "replaced") -> DataFrame:
    """``docs`` with every piece of personal data in ``text`` replaced, and a column ``into``.

    That lists kind, start and end (in the original text) and the surrogate of each.
    Texts without any stay as they are; NULL stays NULL. ``docs`` needs a ``text`` column; a
    column of that name is replaced. Equal rows get equal results. Whoever has ``key`` (1 to 64 bytes) can link surrogates
    to originals, so keep it like a password; the same key gives the same surrogates. None draws a key for this run
    that nobody knows.
    """
    secret = token_bytes(32) if key is None else key.encode()
    if not 0 < len(secret) <= 64:
        raise ValueError("the key must have 1 to 64 bytes")
    held = docs.drop(into)
    place = held.columns.index("text")
    item = StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                       StructField("end", IntegerType()), StructField("surrogate", StringType())])
    arrow_item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("surrogate", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_slices(batches, 1000):
            texts, lists = part.column("text").to_pylist(), []
            for i, text in enumerate(texts):
                items, pieces, last = [], [], 0
                for item in private_items(text or "", secret):
                    pieces += [text[last : item["start"]], item["surrogate"]]
                    last = item["end"]
                    items.append(item)
                if items:
                    texts[i] = "".join([*pieces, text[last:]])
                lists.append(items)
            columns = list(part.columns)
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lists, pa.list_(arrow_item))],
                                             names=[*part.schema.names, into])

    return held.mapInArrow(run, StructType([*held.schema.fields, StructField(into, ArrayType(item))]))
