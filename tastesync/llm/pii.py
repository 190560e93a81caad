"""Format-preserving pseudonymization of PII. Everything runs in the JVM.

Each value is matched by a regex, validated, and mapped through a keyed permutation of the valid
values of that format. A card number stays a card number with a correct check digit, and a date
stays a valid date. Equal values get equal pseudonyms in every document without any lookup table
or shuffle.

Every boundary between digit groups is tried as a match start, so a preceding year or amount cannot
hide a value. Where valid candidates overlap, the non-overlapping set that covers the most text is
selected.
"""

from collections.abc import Callable
from datetime import date
from functools import reduce
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastesync.llm.documents import unique_column_name, with_expensive_column
from tastesync.llm.expressions import bind_once, find_all, total
from tastesync.llm.feistel import FeistelCipher

_START_BOUNDARY = r"(?<![0-9A-Za-z])"
_END_BOUNDARY = r"(?:(?![0-9A-Za-z])|(?=T\d\d:))"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SHORT_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_EMAIL_LOCAL_CHAR = r"[\p{L}\p{N}._%+-]"

# Country codes by IBAN length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}

# Calling codes by the usual number of digits in a national number. Unlisted codes default to 9.
PHONE_DIGITS = {
    8: "45 47 65 216 356 357 370 371 372 852 853 965 968 973 974",
    10: "1 7 20 30 39 43 44 49 52 54 55 57 58 62 63 81 82 90 91 92 98 234 880",
    11: "86",
}
_DEFAULT_PHONE_DIGITS = 9
_CALLING_CODE = (
    r"(?>[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
)
_TRUNK_ZERO = r"(?: ?\(0\))?+"

# Spark datetime patterns mapped to their regexes. The first format that parses is used.
DATE_FORMATS = {
    "yyyy-MM-dd": rf"{_YEAR}-\d\d-\d\d",
    "yyyy/MM/dd": rf"{_YEAR}/\d\d/\d\d",
    "dd.MM.yyyy": rf"\d\d\.\d\d\.{_YEAR}",
    "d.M.yyyy": rf"\d\d?\.\d\d?\.{_YEAR}",
    "MM/dd/yyyy": rf"\d\d/\d\d/{_YEAR}",
    "M/d/yyyy": rf"\d\d?/\d\d?/{_YEAR}",
    "dd/MM/yyyy": rf"\d\d/\d\d/{_YEAR}",
    "d/M/yyyy": rf"\d\d?/\d\d?/{_YEAR}",
    "MMMM d, yyyy": rf"{_MONTH} \d\d?, {_YEAR}",
    "d MMMM yyyy": rf"\d\d? {_MONTH} {_YEAR}",
    "MMM d, yyyy": rf"{_SHORT_MONTH} \d\d?, {_YEAR}",
    "d MMM yyyy": rf"\d\d? {_SHORT_MONTH} {_YEAR}",
}
# The years 1900 to 2099 have exactly 17 times 4,297 days.
_MIN_DATE = date(1900, 1, 1)
_DAY_RADICES = [17, 4297]

# Upper bound on the number of candidates that can start inside a single number or date.
_MAX_LOOKAHEAD_CANDIDATES = 32


def pseudonymize(docs: DataFrame, secret: str, name: str = "pii_kinds") -> DataFrame:
    """Replace the PII in ``text`` and add column ``name`` with the type of each replaced value.

    The types are the keys of ``PII_TYPES``. A value that fails validation, such as a wrong check
    digit or 30 February, is left unchanged, as is all other text. Only dates in the years 1900 to
    2099 count as PII. Dates with slashes are parsed month-first whenever that gives a valid date.

    Null or empty text is unchanged and has no types. Each row is processed independently and in
    full, so duplicate rows, null ids and other columns pass through, and empty input stays empty.

    Keys derived from ``secret`` appear in the query plan, so protect event logs like the secret.
    """
    return _rewrite_pii(docs, secret, name, inverse=False)


def depseudonymize(docs: DataFrame, secret: str, name: str = "pii_kinds") -> DataFrame:
    """Reverse ``pseudonymize``. Restored dates may have different padding or a full month name.

    An ambiguous pseudonym, such as 05/03/2011 for a date that was written day-first, is parsed
    like any other text and may therefore be restored to a different value.
    """
    return _rewrite_pii(docs, secret, name, inverse=True)


def _pseudonymize_email(value: Column, feistel: FeistelCipher) -> Column:
    """Pseudonymize an email address, preserving only the top-level domain."""
    prefix, tld = (F.regexp_extract(value, r"(.*)(\.[^.]+)", group) for group in (1, 2))
    return F.concat(feistel.permute_characters(prefix), tld)


def _pseudonymize_iban(value: Column, feistel: FeistelCipher) -> Column:
    """Pseudonymize an IBAN, preserving the country code and recomputing the two check digits."""
    country = F.left(value, F.lit(2))
    account = F.substr(value, F.lit(5))

    def update_mod97(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    def build_iban(bban: Column) -> Column:
        characters = find_all(F.concat(bban, country, F.lit("00")), r"\w")
        check_digits = 98 - F.aggregate(characters, F.lit(0), update_mod97)
        return F.format_string("%s%02d%s", country, check_digits, bban)

    return F.when(
        build_iban(account) == value,
        bind_once(feistel.permute_characters(account), build_iban),
    )


def _pseudonymize_card(value: Column, feistel: FeistelCipher) -> Column:
    """Pseudonymize a card number, preserving the network digit and recomputing the Luhn digit."""
    network, middle = (
        F.regexp_extract(value, r"(\d)(.*)\d", group) for group in (1, 2)
    )

    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        product = digit.cast("int") * (2 - index_from_right % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    def build_card_number(middle_digits: Column) -> Column:
        payload = F.concat(network, middle_digits)
        luhn_sum = total(F.transform(F.reverse(find_all(payload, r"\d")), luhn_term))
        return F.concat(payload, F.pmod(-luhn_sum, F.lit(10)).cast("string"))

    return F.when(
        build_card_number(middle) == value,
        bind_once(feistel.permute_characters(middle), build_card_number),
    )


def _pseudonymize_ssn(value: Column, feistel: FeistelCipher) -> Column:
    """Pseudonymize an SSN. In a valid SSN no part is zero and the area is below 900 and not 666."""
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    is_valid = (F.least(area, group, serial) > 0) & (area < 900) & (area != 666)
    digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return F.when(
        is_valid, bind_once(feistel.permute(digits, F.lit([898, 99, 9999])), format_ssn)
    )


def _ip_address(value: Column, feistel: FeistelCipher) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = F.split(value, r"\.")
    lower_bounds = F.transform(
        octets, lambda octet: F.lit([0, 10, 100])[F.length(octet) - 1]
    )
    radices = F.transform(
        octets, lambda octet: F.lit([10, 90, 156])[F.length(octet) - 1]
    )
    offsets = F.zip_with(
        octets, lower_bounds, lambda octet, low: octet.cast("int") - low
    )
    new_octets = F.zip_with(
        feistel.permute(offsets, radices),
        lower_bounds,
        lambda offset, low: offset + low,
    )
    return F.array_join(new_octets.cast("array<string>"), ".")


def _pseudonymize_date(value: Column, feistel: FeistelCipher) -> Column:
    """Pseudonymize a date. A given day maps to the same day regardless of its format."""
    min_date = F.lit(_MIN_DATE)
    radix = _DAY_RADICES[0]

    def try_parse(date_format: str, pattern: str) -> Column:
        timestamp = F.when(
            value.rlike(f"^{pattern}$"), F.try_to_timestamp(value, F.lit(date_format))
        )
        parsed = F.struct(
            F.lit(date_format).alias("layout"),
            F.date_diff(timestamp, min_date).alias("number"),
        )
        return F.when(timestamp.isNotNull(), parsed)

    def permute_date(parsed: Column) -> Column:
        date_format = parsed["layout"]
        day_offset = parsed["number"]
        digits = F.array(day_offset % radix, F.floor(day_offset / radix))
        new_offset = bind_once(
            feistel.permute(digits, F.lit(_DAY_RADICES)), lambda p: p[0] + p[1] * radix
        )
        formatted = F.call_function(
            "date_format", F.date_add(min_date, new_offset), date_format
        )
        return F.when(day_offset.isNotNull(), formatted)

    return bind_once(
        F.coalesce(*starmap(try_parse, DATE_FORMATS.items())), permute_date
    )


def _pseudonymize_phone(value: Column, feistel: FeistelCipher) -> Column:
    """Pseudonymize a phone number, preserving the calling code."""
    pattern = rf"(\+{_CALLING_CODE}{_TRUNK_ZERO}|1(?=(?:\D*\d){{10}})|)(.*)"
    calling_code, number = (F.regexp_extract(value, pattern, group) for group in (1, 2))
    return F.concat(calling_code, feistel.permute_characters(number))


def _build_iban_pattern() -> str:
    """Build the IBAN regex.

    A match ends at the country's IBAN length or, for an unlisted country, after its last group.
    """

    def pattern_for_length(length: int, countries: str) -> str:
        n_groups, remainder = divmod(length - 4, 4)
        grouped = rf"(?: [A-Z\d]{{4}}){{{n_groups}}}" + (
            rf" [A-Z\d]{{{remainder}}}" if remainder else ""
        )
        return rf"(?:{countries.replace(' ', '|')})\d\d(?:[A-Z\d]{{{length - 4}}}|{grouped})"

    fallback = (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d[A-Z\d]{0,2})?)"
    )
    return rf"(?=[A-Z]{{2}}\d)(?:{'|'.join([*starmap(pattern_for_length, IBAN_LENGTHS.items()), fallback])})"


def _build_phone_pattern() -> str:
    """Build the phone number regex.

    An international match ends with the digit group that reaches the country's usual length.
    """
    digit = r"(?:\)?[ .-]?\(?\d)"

    def pattern_for_length(length: int, codes: str) -> str:
        national = f"(?:{digit}{{{length},13}}?|{digit}{{6,{length}}})"
        return f"(?={codes.replace(' ', '|')}){_CALLING_CODE}{_TRUNK_ZERO}{national}"

    international = starmap(
        pattern_for_length, [*PHONE_DIGITS.items(), (_DEFAULT_PHONE_DIGITS, "")]
    )
    north_american = (
        r"(?:1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}(?:[.-]\d{4}| \d{4}(?![./-]\d))"
    )
    return rf"\+(?:{'|'.join(international)})(?![./-]\d)|{north_american}"


class PiiType(NamedTuple):
    """A PII type's regex and its pseudonym function, which returns null for invalid values."""

    shape: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


PII_TYPES = {
    "email": PiiType(
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++@(?:[\p{{L}}\p{{N}}-]++\.){{1,126}}\p{{L}}{{2,}}",
        _pseudonymize_email,
    ),
    "iban": PiiType(_build_iban_pattern(), _pseudonymize_iban),
    "card": PiiType(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}", _pseudonymize_card
    ),
    "ssn": PiiType(r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "ip": PiiType(rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)", _ip_address),
    "date": PiiType("|".join(dict.fromkeys(DATE_FORMATS.values())), _pseudonymize_date),
    "phone": PiiType(_build_phone_pattern(), _pseudonymize_phone),
}
# The pattern is a zero-width lookahead, so candidates can overlap.
_CANDIDATE_PATTERN = f"{_START_BOUNDARY}(?=({'|'.join(pii_type.shape for pii_type in PII_TYPES.values())}){_END_BOUNDARY})"


def _rewrite_pii(docs: DataFrame, secret: str, name: str, inverse: bool) -> DataFrame:
    if not secret:
        raise ValueError("pseudonyms need a secret")
    text = F.col("text")

    def build_candidate(value: Column, segment: Column) -> Column:
        """Classify and pseudonymize a match. ``segment`` runs from its start to the next match."""

        def add_branch(case_expr: Column, kind: str) -> Column:
            replacement = PII_TYPES[kind].pseudonym(
                value, FeistelCipher(secret, kind, inverse)
            )
            candidate = _named_struct(
                kind=F.lit(kind), old=value, new=replacement, piece=segment
            )
            return case_expr.when(
                value.rlike(f"^(?:{PII_TYPES[kind].shape})$"), candidate
            )

        return reduce(add_branch, PII_TYPES, F.when(value.isNull(), None))

    def apply_replacements(matches: Column, segments: Column) -> Column:
        candidates = F.transform(
            matches, lambda value, i: build_candidate(value, segments[i + 1])
        )
        return bind_once(
            bind_once(bind_once(candidates, _resolve_overlaps), _splice_replacements),
            lambda spliced: _named_struct(
                text=F.substr(F.concat_ws("", segments[0], spliced["piece"]), F.lit(2)),
                kinds=F.array_compact(spliced["kind"]),
            ),
        )

    def rewrite_text(matches: Column) -> Column:
        # Prepend a space so that a segment precedes the first match, even one at the very start.
        segments = F.split(F.concat(F.lit(" "), text), _CANDIDATE_PATTERN)
        rewritten = bind_once(
            segments, lambda bound_segments: apply_replacements(matches, bound_segments)
        )
        return F.when(F.size(matches) > 0, rewritten).otherwise(
            _named_struct(text=text, kinds=F.array())
        )

    # Every PII pattern requires a digit or an at sign, and prefiltering on those is much cheaper.
    matches = F.regexp_extract_all(
        F.when(text.rlike("[0-9@]"), text), F.lit(_CANDIDATE_PATTERN), 1
    )
    result_col = unique_column_name(docs, "rewritten")
    return (
        with_expensive_column(docs, result_col, bind_once(matches, rewrite_text))
        .withColumns(
            {"text": F.col(result_col)["text"], name: F.col(result_col)["kinds"]}
        )
        .drop(result_col)
    )


def _resolve_overlaps(readings: Column) -> Column:
    """Null out the replacement of each candidate that blocks more later valid text than it covers.

    This is weighted interval scheduling, computed backwards from the end of the text. Ties go to
    the earlier candidate, unless it is a card number that starts like a year.
    """

    def score_candidate(acc: Column, candidate: Column) -> Column:
        match_length = F.length(candidate["old"])
        segment_length = F.length(candidate["piece"])
        is_year_like_card = (candidate["kind"] == "card") & candidate["old"].rlike(
            f"^{_YEAR}"
        )
        lookahead = acc["ahead"]
        next_entry = acc["ahead"][0]
        chars_to_end = next_entry["left"] + segment_length
        next_disjoint = F.get(
            F.filter(
                lookahead, lambda other: other["left"] <= chars_to_end - match_length
            ),
            0,
        )
        suffix_score = F.coalesce(next_disjoint, F.element_at(lookahead, -1))["cover"]
        score = F.when(
            candidate["new"].isNotNull(),
            2 * match_length - is_year_like_card.cast("int") + suffix_score,
        )
        entry = _named_struct(
            left=chars_to_end, cover=F.greatest(score, next_entry["cover"])
        )
        return _named_struct(
            ahead=F.slice(
                F.array_prepend(lookahead, entry), 1, _MAX_LOOKAHEAD_CANDIDATES
            ),
            flags=F.concat(
                F.when(score >= next_entry["cover"], "y").otherwise("n"), acc["flags"]
            ),
        )

    zero = F.lit(0).cast("long")
    initial_state = _named_struct(
        ahead=F.array(_named_struct(left=zero, cover=zero)), flags=F.lit("")
    )
    flags = F.split(
        F.aggregate(F.reverse(readings), initial_state, score_candidate)["flags"], ""
    )
    return F.zip_with(
        readings,
        flags,
        lambda candidate, flag: candidate.withField(
            "new", F.when(flag == "y", candidate["new"])
        ),
    )


def _splice_replacements(readings: Column) -> Column:
    """Return each candidate's ``piece`` after replacement, and its ``kind`` if it was replaced."""

    def is_selected(overlap: Column, candidate: Column) -> Column:
        return (overlap == 0) & candidate["new"].isNotNull()

    def replaced_length(overlap: Column, candidate: Column) -> Column:
        return F.when(
            is_selected(overlap, candidate), F.length(candidate["old"])
        ).otherwise(overlap)

    def accumulate_overlap(acc: Column, candidate: Column) -> Column:
        overlap = replaced_length(acc["overlap"], candidate) - F.length(
            candidate["piece"]
        )
        overlap = F.greatest(overlap, F.lit(0))
        return _named_struct(overlap=overlap, all=F.concat_ws(",", acc["all"], overlap))

    def splice(overlap: Column, candidate: Column) -> Column:
        selected = F.when(is_selected(overlap, candidate), candidate)
        suffix = F.substr(candidate["piece"], replaced_length(overlap, candidate) + 1)
        return _named_struct(
            piece=F.concat_ws("", selected["new"], suffix), kind=selected["kind"]
        )

    # Appending to a string is a plain copy, which is far cheaper than appending to an array.
    overlaps = F.aggregate(
        readings, _named_struct(overlap=F.lit(0), all=F.lit("0")), accumulate_overlap
    )["all"]
    return F.zip_with(F.split(overlaps, ",").cast("array<int>"), readings, splice)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
