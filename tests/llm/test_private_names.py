"""Personal data in many forms and scripts. All people, addresses and accounts are made up for the tests."""

from __future__ import annotations

import pytest

from pulsemart.llm import surrogates


def replaced(text):
    pieces, last = [], 0
    for item in surrogates.private_items(text, b"test key"):
        assert item["surrogate"] != text[item["start"] : item["end"]]
        pieces += [text[last : item["start"]], item["surrogate"]]
        last = item["end"]
    return "".join([*pieces, text[last:]])


@pytest.mark.parametrize("text, private", [
    ("Mr. 王小明", ["王小明"]),
    ("write to 王小明@例え.com", ["王小明", "例え"]),
    ("Señora María García López agreed", ["María", "García", "López"]),
    ("Dr Anne-Marie Smith came", ["Anne", "Marie", "Smith"]),
    ("Mr. J. Smith came", ["Smith"]),
    ("Herr von Goethe schrieb", ["Goethe"]),
    ("Mr. Smith came. Smith left.", ["Smith"]),
    ("господин Иван Петров", ["Иван", "Петров"]),
    ("at 2001:db8::8a2e:370:7334 since", ["8a2e:370:7334"]),
    ("pay to DE89 3704 0044 0532 0130 00 now", ["3704 0044", "DE89"]),
    ("Mrs שרה כהן", ["שרה", "כהן"]),
])
def test_no_part_of_personal_data_stays(text, private):
    found = replaced(text)
    assert not any(part in found for part in private), found
    assert found == replaced(text)


def test_later_mentions_keep_their_person():
    found = replaced("Señora García López met Mr. Smith. García spoke, Smith left; Smithson stayed.")
    garcia, smith = found.split()[1], found.split(" Mr. ")[1].split(".")[0]
    assert found.endswith(f"{garcia} spoke, {smith} left; Smithson stayed.")


def test_bank_accounts_stay_valid_and_plain_text_stays():
    found = replaced("DE89 3704 0044 0532 0130 00").replace(" ", "")
    assert found[:2] == "DE" and surrogates.iban_check("DE", found[4:]) == found[2:4]
    for text in ("std::vector a::b 12:30:45", "Smith came at 10:20", "The drive was long. Mr. and so on", "AB12 CDEF GHIJ KLMN"):
        assert replaced(text) == text
