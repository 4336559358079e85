"""Pseudonyms of bank account numbers and of dates between slashes.  All numbers are made up for these tests."""

from __future__ import annotations

import re

from panelcraft.llm import pseudonyms


def remainder(account):
    plain = account.replace(" ", "")
    return int("".join(str(int(sign, 36)) for sign in plain[4:] + plain[:4])) % 97


def made_up(country, rest):
    return f"{country}{98 - remainder(f'{country}00{rest}'):02d}{rest}"


def spaced(account):
    return " ".join(re.findall(".{1,4}", account))


def replaced(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [row.text for row in pseudonyms.pseudonymise(docs, "key of the test").orderBy("doc_id").collect()]


def test_accounts_stay_valid_and_linked(spark):
    accounts = [made_up("DE", "500105175407324931"), made_up("GB", "WEST12345698765432"), made_up("FR", "20041010050500013M02606"), made_up("NO", "86011117947"),
                made_up("AT", "1904300234573201")]
    texts = [text for account in accounts for text in (f"to {account}.", f"{spaced(account)} EUR 12 AND MORE", f"({spaced(account)})")]
    new = replaced(spark, texts)
    found = []
    for i, account in enumerate(accounts):
        plain, followed, framed = new[3 * i : 3 * i + 3]
        pseudonym = plain[3:-1]
        found.append(pseudonym)
        assert pseudonym != account and remainder(pseudonym) == 1
        assert re.sub("[0-9]", "0", pseudonym) == re.sub("[0-9]", "0", account)
        assert followed == f"{spaced(pseudonym)} EUR 12 AND MORE" and framed == f"({spaced(pseudonym)})"
    assert len(set(found)) == len(accounts)


def test_what_only_looks_like_an_account(spark):
    wrong = "DE00500105175407324931"
    card, after_code, kept = replaced(spark, ["4111 1111 1111 1111", "AB12 4111 1111 1111 1111", f"code {wrong}, AB12CDEFGHIJKLMN"])
    assert card != "4111 1111 1111 1111" and after_code == f"AB12 {card}"
    assert kept == f"code {wrong}, AB12CDEFGHIJKLMN"


def test_dates_that_start_with_the_day(spark):
    iso, day_first, month_first, neither = replaced(spark, ["1999-12-31", "31/12/1999", "12/31/1999", "31/13/1999"])
    year, month, day = iso.split("-")
    assert iso != "1999-12-31" and day_first == f"{day}/{month}/{year}" and month_first == f"{month}/{day}/{year}"
    assert neither == "31/13/1999"
