import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskspark.llm import queries
from riskspark.llm.feistel import FeistelCipher
from riskspark.llm.pii_formats import iban_remainder, luhn_remainder
from riskspark.llm.pseudonyms import pseudonymise, restore, rewrite_text
from riskspark.session import configured
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import index_by_key

# All keys and PII in this module are synthetic test values.
KEY = b"a key that is only for this test"
CIPHER = FeistelCipher(KEY)
INVERSE = FeistelCipher(KEY, inverse=True)
PII_TYPE_BY_VALUE = {
    "Jo.Doe+news@mail7.example.com": "email",
    "zoé.34@example.org": "email",
    "+1 (017) 555-7713": "phone",
    "212-555-0147": "phone",
    "+44 20 7946 0958": "phone",
    "020 7946 0958": "phone",
    "4111111111111111": "card",
    "4111 1111 1111 1112": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "ghp_madeUp0Key1For2This3Test": "credential",
    "078-05-1120": "ssn",
    "192.0.2.77": "ip",
    "2001:db8::8a2e:370:7334": "ip",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "29/02/1984": "date",
}
NON_PII_TEXTS = [
    "Licensed under CC BY-NC 4.0. See version 3.",
    "In 1999 it cost 1,250.75 or 3.1415926535897932 at 12:30:45",
    "2023-02-30 300.1.1.1 1.2.3.4.5 000-12-3456 GB83 WEST 1234 5698 7654 32",
    "ab4111111111111111cd 1700000000000 @handle a@b std::vector",
    "commit 0123456789abcdef0123 token = internationalisation task-2nd-of-three-parts",
]


def pseudonymize(text: str, cipher: FeistelCipher = CIPHER) -> str:
    return rewrite_text(text, cipher)[0]


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "Aa"[c.islower()] if c.isalpha() else c for c in text
    )


@pytest.mark.parametrize("size", [1, 2, 7, 100, 367])
def test_cipher_is_invertible_permutation_of_valid_numbers(size):
    valid = range(0, size, 2)
    encrypted = [CIPHER.number(n, size, "t", valid.__contains__) for n in valid]
    assert sorted(encrypted) == list(valid)
    assert [
        INVERSE.number(n, size, "t", valid.__contains__) for n in encrypted
    ] == list(valid)


@pytest.mark.parametrize("value", PII_TYPE_BY_VALUE)
def test_pseudonym_preserves_format_and_depends_on_key(value):
    text, spans = rewrite_text(f"Ask ({value}). Now", CIPHER)
    assert spans == [
        {"kind": PII_TYPE_BY_VALUE[value], "start": 5, "end": 5 + len(value)}
    ]
    assert value not in text and shape(text) == shape(f"Ask ({value}). Now")
    assert pseudonymize(text, INVERSE) == f"Ask ({value}). Now"
    assert (
        pseudonymize(value) in text
        and pseudonymize(value, FeistelCipher(KEY[::-1])) not in text
    )


def test_adjacent_pii_values_are_detected_separately():
    for first in PII_TYPE_BY_VALUE:
        for second in PII_TYPE_BY_VALUE:
            assert (
                pseudonymize(f"{first} {second}")
                == f"{pseudonymize(first)} {pseudonymize(second)}"
            )


@pytest.mark.parametrize(
    "line", ['token = "{}"', "API_KEY={}", "'password': '{}'", "Bearer {}"]
)
def test_labelled_secret_is_replaced_and_stays_hexadecimal(line):
    secret = "0123456789abcdef" * 5
    text, (span,) = rewrite_text(line.format(secret), CIPHER)
    pseudonym = text[span["start"] : span["end"]]
    assert (
        text == line.format(pseudonym)
        and pseudonym != secret
        and re.fullmatch("[0-9a-f]{80}", pseudonym)
    )
    assert pseudonymize(f"secret: {secret.upper()}") == f"secret: {pseudonym.upper()}"
    assert pseudonymize(text, INVERSE) == line.format(secret)


def test_pseudonymised_secret_never_gains_issuer_prefix():
    for number in range(2000):
        line = f"token: xy-{number:016d}z"
        assert (
            "sk-" not in pseudonymize(line)
            and pseudonymize(pseudonymize(line), INVERSE) == line
        )


def test_pseudonyms_have_valid_checksums():
    assert (
        luhn_remainder("4111111111111111")
        == luhn_remainder(pseudonymize("4111111111111111"))
        == 0
    )
    assert iban_remainder(pseudonymize("GB82WEST12345698765432")) == 1


def test_pseudonyms_are_consistent_across_formats():
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %b %Y"]
    birth_date = datetime(1984, 2, 9)
    assert (
        len(
            {
                datetime.strptime(pseudonymize(f"{birth_date:{fmt}}"), fmt)
                for fmt in date_formats
            }
            - {birth_date}
        )
        == 1
    )
    assert pseudonymize("4111-1111-1111-1111").replace("-", "") == pseudonymize(
        "4111111111111111"
    )
    assert pseudonymize("+12125550147") == "+1" + pseudonymize("212.555.0147").replace(
        ".", ""
    )
    assert pseudonymize("JO@EXAMPLE.COM").lower() == pseudonymize("jo@example.com")


@pytest.mark.parametrize("text", NON_PII_TEXTS)
def test_non_pii_text_is_unchanged(text):
    assert rewrite_text(text, CIPHER) == (text, [])


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*PII_TYPE_BY_VALUE, *" .-@+:/"]) | st.text(max_size=3)
    ).map("".join)
)
def test_spans_never_overlap(text):
    rewritten, spans = rewrite_text(text, CIPHER)
    bounds = [
        0,
        *(span[field] for span in spans for field in ("start", "end")),
        len(rewritten),
    ]
    assert bounds == sorted(bounds)


def test_handles_edge_case_rows_and_restores_original_text(spark):
    pii_text = " and ".join(PII_TYPE_BY_VALUE) + " " + "x" * 50_000 + " " + "1" * 50_000
    docs = documents(spark, [*EDGE_CASE_ROWS, (9, pii_text)], clashing="replaced other")
    *clean_rows, pii_row = pseudonymise(docs, KEY).collect()
    assert clean_rows == [
        (doc_id, "theirs", text, 0, []) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert pii_row.n_replaced == len(PII_TYPE_BY_VALUE)
    assert restore(pseudonymise(docs, KEY), KEY).collect()[-1].text == pii_text
    assert pseudonymise(docs, KEY, ["ssn"]).collect()[-1].n_replaced == 1
    assert pseudonymise(docs.limit(0), KEY).collect() == []
    with pytest.raises(ValueError, match="key"):
        pseudonymise(docs, b"short")


def test_query_replaces_all_pii(spark, tiny, tiny_texts):
    pii_pattern = re.compile(
        r"\S+@[\w.]+\w|\+1 \(\d+\) \d+-\d+|\b\d{16}\b|\b(?:\d+\.){3}\d+|\b[0-9A-Fa-f]{40}\b"
    )
    with configured(spark, {queries.PSEUDONYM_KEY_SETTING: KEY.decode()}):
        actual = index_by_key(queries.pseudonymised_documents(spark, tiny), "doc_id")
    assert any(row.n_replaced for row in actual.values())
    for doc_id, text in tiny_texts.items():
        values, rewritten = pii_pattern.findall(text), actual[doc_id].text
        assert actual[doc_id].n_replaced == len(values)
        assert not any(value in rewritten for value in values)
        assert pii_pattern.sub("", rewritten) == pii_pattern.sub("", text)
