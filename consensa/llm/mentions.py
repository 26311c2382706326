"""Column expressions that extract identifiers from a text, with their offsets and surrounding context.

The regexes are possessive and start matching only at the beginning of a run of their characters. They match the same
text as their plain equivalents, but in linear time and without the recursion that overflows the JVM stack on long runs.
"""

from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from consensa.llm.arrays import bind_once, exclusive_scan

# The PII kinds detected by rules, in the order used to sort spans with the same start.
PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"
# The documented access key formats of AWS, GitHub, Google and Stripe.
_ACCESS_KEY_PATTERN = r"(?:A[KS]IA[A-Z0-9]{16}|gh[oprsu]_[A-Za-z0-9]{36}|AIza[\w-]{35}|[rs]k_live_[A-Za-z0-9]{24,}+)(?!\w)"
# Candidate identifiers: an access key, grouped digits, or a token containing a digit or an at sign.
_DIGIT_GROUPS_PATTERN = r"[+(]?[0-9]++(?:[\x20()./-]{1,2}[0-9]++)++\w*+"
_TOKEN_PATTERN = r"(?=[A-Za-z_./+-]*+[0-9@])[\w.@/+-]*\w"
_CANDIDATE_PATTERN = (
    rf"(?<![\w.@/+-])(?:{_ACCESS_KEY_PATTERN}|{_DIGIT_GROUPS_PATTERN}|{_TOKEN_PATTERN})"
)
# The assignment operator between a label and its value, as in: pin = "
_ASSIGNMENT_PATTERN = r"""([=:#])[\x20\t]*+["']?\z"""
_MIN_CANDIDATE_CHARS = 6
_CONTEXT_CHARS = 64


def extract_mentions(text: Column) -> Column:
    """Return the rule matches and the candidates not covered by them, sorted by ``start`` and then by kind.

    Each mention has a ``start`` and an exclusive ``end`` in code points, a ``kind`` (null for a candidate), a
    ``value``, and the context ``before`` and ``after`` it. A null text returns an empty array.
    """
    rules = (
        (_EMAIL_PATTERN, lambda _: F.lit(True)),
        (_IP_PATTERN, _is_ip_address),
        (_CARD_PATTERN, _is_card_number),
        (_PHONE_PATTERN, _is_phone_number),
    )
    detectors = [
        *zip(PII_KINDS, rules, strict=True),
        (None, (_CANDIDATE_PATTERN, _is_long_enough)),
    ]
    matches = [
        _find_matches(text, order, kind, *rule)
        for order, (kind, rule) in enumerate(detectors)
    ]
    mentions = bind_once(F.sort_array(F.concat(*matches)), _drop_covered_candidates)
    return F.when(text.rlike(f"[0-9@]|{_ACCESS_KEY_PATTERN}"), mentions).otherwise(
        F.array()
    )


def is_credential(value: Column, before: Column) -> Column:
    """Check whether a candidate is a known access key format, or 128 bits or more of hex assigned in quotes.

    Bare hex is just as likely to be a checksum or a commit hash, so it is left to the context patterns to classify.
    """
    is_assigned_hex = value.rlike(r"^\p{XDigit}{32,}+\z") & before.rlike(
        r"""=[\x20\t]*+["']\z"""
    )
    return _is_access_key(value) | is_assigned_hex


def _find_matches(
    text: Column, order: int, kind: str | None, pattern: str, is_valid
) -> Column:
    """Return the valid leftmost non-overlapping matches. Offsets are derived from the match and gap lengths."""

    def build_mentions(values: Column, gaps: Column, gap_offsets: Column) -> Column:
        def build_mention(value: Column, i: Column) -> Column:
            start = gap_offsets[i] + F.length(gaps[i])
            mention = F.struct(
                start.alias("start"),
                F.lit(order).alias("order"),
                (start + F.length(value)).alias("end"),
                F.lit(kind).cast("string").alias("kind"),
                value.alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )
            return F.when(is_valid(value), mention)

        return F.filter(F.transform(values, build_mention), F.isnotnull)

    def locate_matches(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return bind_once(
            exclusive_scan(lengths, add),
            lambda gap_offsets: build_mentions(values, gaps, gap_offsets),
        )

    def to_mentions(values: Column) -> Column:
        mentions = bind_once(
            F.split(text, pattern), lambda gaps: locate_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, mentions).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), to_mentions)


def extract_context_patterns(before: Column, value: Column, after: Column) -> Column:
    """Return a mention's context patterns, such as ``call me _``, from the words on its line up to the next number.

    A pattern has two words, since a single word like ``on`` is too generic. One word is enough only if it stands alone,
    like a label. An assigned value also gets a label pattern, ``token = _``, and a shape pattern, ``= <hex>``, which
    generalises from the labels of the seeds to unseen labels.
    """
    left_words = F.regexp_extract_all(
        F.lower(F.regexp_extract(before, r"[^0-9@\n]*\z", 0)), F.lit(r"\p{L}+"), 0
    )
    right_words = F.regexp_extract_all(
        F.lower(F.regexp_extract(after, r"^[^0-9@\n]*", 0)), F.lit(r"\p{L}+"), 0
    )
    second_last, last = (F.try_element_at(left_words, F.lit(i)) for i in (-2, -1))
    first, second = (F.try_element_at(right_words, F.lit(i)) for i in (1, 2))
    assignment_op = F.nullif(
        F.regexp_extract(before, _ASSIGNMENT_PATTERN, 1), F.lit("")
    )
    patterns = F.array(
        F.concat(F.coalesce(second_last, F.lit("^")), F.lit(" "), last, F.lit(" _")),
        F.concat(last, F.lit(" _ "), first),
        F.concat(F.lit("_ "), first, F.lit(" "), second),
        F.concat(last, F.lit(" "), assignment_op, F.lit(" _")),
        F.concat(assignment_op, F.lit(" "), _classify_charset(value)),
    )
    return F.filter(patterns, F.isnotnull)


def _classify_charset(value: Column) -> Column:
    """Return the charset of a random-looking value (16 or more alphanumerics, including a letter), otherwise null."""
    charset = F.when(value.rlike(r"^\p{XDigit}++\z"), "<hex>").otherwise(
        "<alphanumeric>"
    )
    return F.when(value.rlike(r"^(?=[0-9]*+[A-Za-z])\p{Alnum}{16,}+\z"), charset)


def _drop_covered_candidates(found: Column) -> Column:
    """Drop candidates that overlap a rule match. Candidates never overlap each other, so any overlap is with a rule.

    A key-like candidate is kept unless fully covered, since a key's digits may pass for a card number by chance.
    """

    def should_keep(mention: Column, i: Column, prev_ends: Column) -> Column:
        next_start = F.coalesce(F.get(found, i + 1)["start"], mention["end"])
        is_disjoint = (prev_ends[i] <= mention["start"]) & (
            next_start >= mention["end"]
        )
        is_key_like = _classify_charset(mention["value"]).isNotNull() | _is_access_key(
            mention["value"]
        )
        return (
            mention["kind"].isNotNull()
            | is_disjoint
            | ((prev_ends[i] < mention["end"]) & is_key_like)
        )

    running_max_ends = exclusive_scan(found["end"], F.greatest)
    return bind_once(
        running_max_ends,
        lambda prev_ends: F.filter(
            found, lambda mention, i: should_keep(mention, i, prev_ends)
        ),
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_access_key(value: Column) -> Column:
    return value.rlike(rf"^{_ACCESS_KEY_PATTERN}\z")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    """Check whether the value has 12 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    def is_valid(digits: Column) -> Column:
        reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("."), 0).cast(
            "array<int>"
        )
        checksum = F.aggregate(
            F.transform(reversed_digits, luhn_term),
            F.lit(0),
            lambda acc, digit: acc + digit,
        )
        return F.length(digits).between(12, 19) & (checksum % 10 == 0)

    return bind_once(_extract_digits(value), is_valid)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_long_enough(value: Column) -> Column:
    return F.length(value) >= _MIN_CANDIDATE_CHARS
