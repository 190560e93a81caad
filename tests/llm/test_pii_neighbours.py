"""Test PII adjacent to years, amounts, uppercase words and other PII against a Python reference.

All values are synthetic.
"""

import hashlib
import random
import re
import struct
from datetime import datetime, timedelta
from functools import cache

import xxhash

from tastesync.llm.pii import pseudonymize
from tests.llm.support import assert_no_python_udfs, documents

SECRET = "made-up secret"
FIRST_DAY = datetime(1900, 1, 1)
DATE_FORMATS = {
    "%Y-%m-%d": r"\d{4}-\d\d-\d\d",
    "%m/%d/%Y": r"\d\d/\d\d/\d{4}",
    "%d/%m/%Y": r"\d\d/\d\d/\d{4}",
    "%B %-d, %Y": r"May \d\d?, \d{4}",
    "%b %-d, %Y": r"[A-Z][a-z][a-z] \d\d?, \d{4}",
}


def feistel(kind, values, radices):
    key = hashlib.sha256(f"{kind}:{SECRET}".encode()).hexdigest()
    values = list(values)
    for round_no in range(10):
        message = ",".join(
            map(str, [key, round_no, len(values), *values[1 - round_no % 2 :: 2]])
        )
        seed = xxhash.xxh64_intdigest(
            hashlib.sha256(message.encode()).hexdigest().encode(), 42
        )
        for i in range(round_no % 2, len(values), 2):
            (offset,) = struct.unpack(
                ">q", xxhash.xxh64_digest(struct.pack("<i", i), seed)
            )
            values[i] = (values[i] + offset) % radices[i]
    return values


def with_moved_digits(kind, text):
    digits = re.findall(r"\d", text)
    encrypted = iter(feistel(kind, map(int, digits), [10] * len(digits)))
    return re.sub(r"\d", lambda _: str(next(encrypted)), text)


def card(payload):
    doubled = (
        int(d) * (2 - n % 2) for n, d in enumerate(re.findall(r"\d", payload)[::-1])
    )
    return payload + str(-sum(sum(divmod(product, 10)) for product in doubled) % 10)


def belgian_iban(account):
    return f"BE{98 - int(account.replace(' ', '') + '111400') % 97:02}{account}"


def pseudonym(value):
    """Return the pseudonym if the text is exactly one valid PII value, otherwise None."""
    if re.fullmatch(r"\d{4}( \d{4}){3}", value) and card(value[:-1]) == value:
        return card(value[0] + with_moved_digits("card", value[1:-1]))
    if re.fullmatch(r"BE\d\d( \d{4}){3}", value) and belgian_iban(value[4:]) == value:
        return belgian_iban(with_moved_digits("iban", value[4:]))
    if re.fullmatch(r"\+44 \d\d \d{4} \d{4}", value):
        return "+44" + with_moved_digits("phone", value[3:])
    if re.fullmatch(r"\d{3} \d{3} \d{4}", value):
        return with_moved_digits("phone", value)
    for fmt in (
        fmt for fmt, pattern in DATE_FORMATS.items() if re.fullmatch(pattern, value)
    ):
        try:
            day_offset = (
                datetime.strptime(value, fmt.replace("%-", "%")) - FIRST_DAY
            ).days
        except ValueError:
            continue
        low, high = feistel("date", divmod(day_offset, 17)[::-1], [17, 4297])
        return (FIRST_DAY + timedelta(low + 17 * high)).strftime(fmt)
    return None


def reference_rewrite(text):
    """Try every word span and pseudonymize the valid matches that maximize coverage."""
    words = text.split(" ")

    @cache
    def best_rewrite(start):
        if start == len(words):
            return 0, []
        candidates = []
        for stop in range(start + 1, len(words) + 1):
            if replacement := pseudonym(original := " ".join(words[start:stop])):
                score = 2 * len(original) - bool(re.match(r"(19|20)\d\d ", original))
                candidates.append(
                    (
                        score + best_rewrite(stop)[0],
                        [replacement, *best_rewrite(stop)[1]],
                    )
                )
        candidates.append(
            (best_rewrite(start + 1)[0], [words[start], *best_rewrite(start + 1)[1]])
        )
        return max(candidates, key=lambda candidate: candidate[0])

    return " ".join(best_rewrite(0)[1])


def rewritten(spark, texts):
    result = pseudonymize(documents(spark, enumerate(texts)), SECRET)
    assert_no_python_udfs(result)
    return result.toArrow().sort_by("doc_id")["text"].to_pylist()


def test_adjacent_tokens_do_not_affect_detection_or_pseudonyms(spark):
    values = [
        "4111 1111 1111 1111",
        "BE68 5390 0754 7034",
        "+44 20 7946 0958",
        "415 555 0113",
    ]
    values += ["25/12/1984", "12/25/1984", "Dec 25, 1984", "1984-12-25"]
    non_pii = [
        "paid",
        "24",
        "100",
        "100 200",
        "EUR",
        "BANK",
        *map(str, range(2020, 2030)),
    ]
    pairs = [
        (a, b) for a in values + non_pii for b in values + non_pii if {a, b} & {*values}
    ]
    expected = [" ".join(pseudonym(part) or part for part in pair) for pair in pairs]
    assert all(pseudonym(value) not in (None, value) for value in values)
    assert rewritten(spark, map(" ".join, pairs)) == expected


def test_random_value_sequences_match_reference_implementation(spark):
    rng = random.Random(11)

    def fill_digits(template):
        return re.sub("#", lambda _: str(rng.randrange(10)), template)

    def random_fragment():
        day = FIRST_DAY + timedelta(rng.randrange(73_049))
        return rng.choice(
            [
                card(fill_digits("4### #### #### ###")),
                belgian_iban(fill_digits(" #### #### ####")),
                day.strftime(rng.choice(["%m/%d/%Y", "%d/%m/%Y", "%b %-d, %Y"])),
                *map(
                    fill_digits,
                    ["+44 ## #### ####", "### ### ####", "20##", "####", "###", "and"],
                ),
            ]
        )

    texts = [" ".join(random_fragment() for _ in range(8)) for _ in range(300)]
    assert rewritten(spark, texts) == [reference_rewrite(text) for text in texts]
