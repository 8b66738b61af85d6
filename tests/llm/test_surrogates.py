"""Surrogates for personal data. All people, addresses and numbers here are made up for the test."""

import re

from clickcredit.llm import surrogates


def replaced(frame, *texts):
    rows = surrogates.replace_personal_data(frame(list(enumerate(texts))), key="k").collect()
    return [r["text"] for r in sorted(rows, key=lambda r: r["doc_id"])]


def is_valid_card(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_short_addresses_end_with_different_surrogates(frame):
    letters = "abcdefghijklmnopqrst"
    old = [f"{a}@{b}.com" for a in letters for b in letters]
    new = replaced(frame, " ".join(old), "c@d.com")
    mails = new[0].split(" ")
    assert len(set(mails)) == len(old) == 400 and not set(mails) & set(old)
    assert all(re.fullmatch(r"[a-z]\d*@[a-z]\.com", m) for m in mails)
    assert new[1] == mails[old.index("c@d.com")]


def test_names_outside_the_surrogates_and_later_partial_mentions(frame):
    one, two, three, plain = replaced(frame, "Robert Jones came. Jones met Dr. Zelda O'Hara; Mr Jones and Robert left, O'Hara stayed.", "Robert Q. Jones",
                                      "My name is Quilla Vane-Moor. Mr Tarn", "Jones and Robert and The End")
    given, family = two.split()
    assert given in surrogates.GIVEN["latin m"] and family != "Jones"
    other = re.fullmatch(rf"{given} {family} came. {family} met Dr. (\w+) (\w+); Mr {family} and {given} left, (\w+) stayed.", one)
    assert other and other[1] in surrogates.GIVEN["latin f"] and other[2] == other[3] != family
    assert re.fullmatch(r"My name is \w+ \w+\. Mr \w+", three) and not re.search("Quilla|Vane|Moor|Tarn", three)
    assert plain == "Jones and Robert and The End"


def test_numbers_keep_their_calling_code_and_check_digit(frame):
    phone, card = replaced(frame, "+49 30 1234567", "4111 1111 1111 1111")
    assert re.fullmatch(r"\+49 \d\d \d{7}", phone)
    assert phone != "+49 30 1234567" and card != "4111 1111 1111 1111"
    assert re.fullmatch(r"4\d{3}( \d{4}){3}", card) and is_valid_card(card.replace(" ", ""))
