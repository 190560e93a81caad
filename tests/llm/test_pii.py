import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tastesync.llm.__main__ import main
from tastesync.llm.feistel import FeistelCipher
from tastesync.llm.pii import pseudonymize, depseudonymize
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    documents,
    random_text,
    with_clashes,
)

# All of these values are synthetic test data.
VALID_PII = {
    "Ann.Lée42@mail.example.org": "email",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "219-09-9999": "ssn",
    "192.0.2.41": "ip",
    "1984-03-05": "date",
    "05.03.1984": "date",
    "March 5, 1984": "date",
    "+1 (017) 555-0113": "phone",
    "017-555-0113": "phone",
    "+44 20 7946 0958": "phone",
}
INVALID_PII = (
    "4111111111111112 DE88370400440532013000 666-12-3456 219-00-9999 256.1.1.1 1.2.3.4.5 "
    "2023-02-30 version 2.0, 12345 items, a4111111111111111f, @home"
)
LONG_TEXT = " ".join(f"{random_text(n, 50)} 192.0.2.41" for n in range(400))


@pytest.fixture(scope="module")
def texts():
    return [
        *(f"({value}), ok" for value in VALID_PII),
        INVALID_PII,
        None,
        "",
        LONG_TEXT,
    ]


@pytest.fixture(scope="module")
def rewritten(spark, texts):
    rows = [*enumerate(texts), (None, texts[0]), (None, texts[0])]
    result_df = pseudonymize(with_clashes(documents(spark, rows)), "made-up secret")
    assert_no_python_udfs(result_df)
    return result_df.toArrow().sort_by("doc_id")


@pytest.fixture(scope="module")
def new(rewritten):
    return {
        original: text[1:-5]
        for original, text in zip(VALID_PII, rewritten["text"].to_pylist())
    }


def shape(value):
    return [(c.isdigit(), c.isupper()) if c.isalnum() else c for c in value]


def digits(value):
    return re.sub(r"\D", "", value)


def test_replaces_every_pii_type_preserving_format(rewritten, new):
    assert rewritten["pii_kinds"].to_pylist()[: len(VALID_PII)] == [
        [kind] for kind in VALID_PII.values()
    ]
    for original, pseudonym in new.items():
        assert pseudonym != original
        if "March" not in original:
            assert shape(pseudonym) == shape(original)


def test_pseudonyms_are_valid_values(new):
    for original, kind in VALID_PII.items():
        if kind == "card":
            weighted = (
                int(d) * (1 + n % 2) for n, d in enumerate(digits(new[original])[::-1])
            )
            assert sum(sum(divmod(product, 10)) for product in weighted) % 10 == 0
        if kind == "iban":
            iban = new[original].replace(" ", "")
            assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert ipaddress.ip_address(new["192.0.2.41"]).version == 4


def test_pseudonyms_are_consistent_across_documents_and_formats(rewritten, new):
    assert new["4111111111111111"] == digits(new["4111-1111-1111-1111"])
    assert digits(new["+1 (017) 555-0113"]) == "1" + digits(new["017-555-0113"])
    expected_date = datetime.fromisoformat(new["1984-03-05"])
    assert datetime.strptime(new["05.03.1984"], "%d.%m.%Y") == expected_date
    assert datetime.strptime(new["March 5, 1984"], "%B %d, %Y") == expected_date
    first_text, *_, long_text, null_id_text, duplicate_text = rewritten[
        "text"
    ].to_pylist()
    assert long_text == LONG_TEXT.replace("192.0.2.41", new["192.0.2.41"])
    assert first_text == null_id_text == duplicate_text


def test_invalid_values_and_empty_texts_are_unchanged(rewritten):
    non_pii_rows = rewritten.slice(len(VALID_PII), 3)
    assert non_pii_rows["text"].to_pylist() == [INVALID_PII, None, ""]
    assert non_pii_rows["pii_kinds"].to_pylist() == [[], [], []]
    assert_conflicting_columns_preserved(rewritten)


def test_depseudonymize_restores_original_text(spark, rewritten, texts):
    restored_df = depseudonymize(spark.createDataFrame(rewritten), "made-up secret")
    assert (
        restored_df.toArrow().sort_by("doc_id")["text"].to_pylist()[: len(texts)]
        == texts
    )


def test_dates_stay_distinct_at_range_boundaries(spark):
    days = [
        date(1900, 1, 1) + timedelta(n) for n in [*range(200), *range(72_849, 73_049)]
    ]
    assert days[-1] == date(2099, 12, 31)
    result_df = pseudonymize(
        documents(spark, [(1, " ".join(map(str, days)))]), "made-up secret"
    )
    pseudonyms = {date.fromisoformat(day) for day in result_df.first()["text"].split()}
    assert len(pseudonyms) == len(days) and all(
        1900 <= day.year <= 2099 for day in pseudonyms
    )
    assert result_df.limit(0).toArrow().column_names == [
        "doc_id",
        "text",
        "source",
        "pii_kinds",
    ]


def test_feistel_cipher_is_secret_dependent_permutation(spark):
    value = F.array(
        F.col("id") % 3, F.floor(F.col("id") / 3) % 7, F.floor(F.col("id") / 21)
    )
    permuted_cols = (
        FeistelCipher(secret, "test").permute(value, F.lit([3, 7, 5]))
        for secret in "ab"
    )
    domain, permuted_a, permuted_b = zip(
        *spark.range(105).select(value, *permuted_cols).collect()
    )
    assert sorted(permuted_a) == sorted(permuted_b) == sorted(domain)
    assert sum(a == b for a, b in zip(permuted_a, permuted_b)) < 10


def test_accepts_empty_input_but_rejects_empty_secret(spark):
    assert pseudonymize(documents(spark, []), "made-up secret").collect() == []
    with pytest.raises(ValueError):
        pseudonymize(documents(spark, []), "")


def test_cli_requires_secret(spark, corpus_dir, tmp_path):
    with pytest.raises(SystemExit, match="secret"):
        main(["pii_pseudonyms", "--data", corpus_dir, "--result", f"{tmp_path}/out"])
