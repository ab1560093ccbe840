"""Find personal data in texts: patterns propose, checksums and context decide.

Each kind has a pattern that proposes spans.  Validators then confirm them:
every part of an IP address is at most 255, card numbers pass the Luhn test,
bank accounts (IBAN) pass the mod-97 test and phone numbers have 10 to 15
digits.  Every confirmed span gets a score: a base value per kind, raised
when a word that goes with the kind stands shortly before it or before the
list that it is in.  Kinds whose
shape alone proves little (keys, social security numbers) are reported only
with such a word.

All of it is built from Spark's own expressions; no row leaves its partition.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm.text import let, whole
from offerlake.sources.feeds import read_table

#: Characters before a span in which a context word counts, and most characters between items of a list.
CONTEXT_CHARS = 40
#: Added to the score of a span with a context word.
CONTEXT_BONUS = 0.4
#: Spans below this score are not reported.
LEAST_SCORE = 0.5
#: Spans per block when positions are summed; bounds the work for texts with very many spans.
BLOCK = 256

#: Length of an account number by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD", 28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}

_IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"


def _iban_pattern() -> str:
    """Account numbers end where their country's length says, so that a word
    after them stays out; those of other countries may have any length."""
    shapes = [rf"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}" + (rf" ?[A-Z0-9]{{{length % 4}}}" if length % 4 else "") for length, codes in IBAN_LENGTHS.items()]
    other = rf"(?!{'|'.join(IBAN_LENGTHS.values())})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*shapes, other])})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data is found.

    ``hint`` is a text that every match contains, or None: texts without it
    are not searched.  ``confirm`` tells whether a proposed match holds.
    """

    name: str
    pattern: str
    score: float
    context: str
    confirm: Callable[[Column], Column]
    hint: str | None = None


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a text of digits passes the Luhn test."""

    def doubled(digit: Column, place: Column) -> Column:
        twice = digit * (1 + place % 2)
        return twice - F.when(twice > 9, 9).otherwise(0)

    from_right = F.split(F.reverse(digits), "")
    values = F.transform(from_right, lambda c, i: doubled(c.cast("int"), i))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an international bank account number passes the mod-97 test."""
    compact = F.upper(F.replace(account, F.lit(" "), F.lit("")))
    turned = let(compact, lambda a: F.concat(F.substr(a, F.lit(5)), F.left(a, F.lit(4))))
    values = F.transform(F.split(turned, ""), lambda c: F.conv(c, 36, 10).cast("int"))
    rest = F.aggregate(values, F.lit(0), lambda r, v: (r * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return rest == 1


#: In the order in which spans with the same start are listed.  The patterns
#: start only where a longer match could not have started earlier, and don't
#: give characters back, so long runs cost no more than their length.
KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9, "mail|contact|write to", lambda m: F.lit(True), hint="@",
    ),
    Kind(
        "ip",
        r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        0.6, "ip|address|host|server", lambda m: m.rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$"), hint=".",
    ),
    Kind(
        "card",
        r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
        0.6, "card|visa|master|amex|payment", lambda m: luhn_valid(_digits(m)),
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.6, "phone|tel|call|mobile|fax|whatsapp", lambda m: F.length(_digits(m)).between(10, 15), hint="+",
    ),
    Kind(
        "iban",
        _iban_pattern(),
        0.7, "iban|account|bank|konto|cuenta|compte", mod97_valid,
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.3, "ssn|social security", lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), hint="-",
    ),
    Kind(
        "secret",
        r"[0-9A-Fa-f](?<![0-9A-Za-z][0-9A-Fa-f])[0-9A-Fa-f]{31,}+(?![0-9A-Za-z])",
        0.3, "token|secret|password|passwd|api.?key|access.?key", lambda m: F.lit(True),
    ),
)
BASE_KINDS = ("email", "ip", "card", "phone")

SPANS = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


def _running_total(steps: Column) -> Column:
    """Running total of an array of integers, in blocks."""

    def total(a: Column) -> Column:
        return F.aggregate(a, F.lit(0), lambda x, y: x + y)

    def within(s: Column, sums: Column) -> Column:
        def at(_: Column, i: Column) -> Column:
            block = F.floor(i / BLOCK).cast("int")
            return total(F.slice(sums, F.lit(1), block)) + total(F.slice(s, block * BLOCK + 1, i % BLOCK + 1))

        return F.transform(s, at)

    def blocks(s: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(s), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda b: total(F.slice(s, b, F.lit(BLOCK))))

    return let(steps, lambda s: let(blocks(s), lambda sums: within(s, sums)))


def _spans_of(text: Column, kind: Kind, rank: int) -> Column:
    """Confirmed spans of one kind; positions follow from the lengths of the
    matches and of the texts between them."""
    none = F.array().cast(SPANS)

    def located(matches: Column) -> Column:
        between = F.split(text, kind.pattern, -1)
        pairs = F.zip_with(matches, F.slice(between, F.lit(1), F.size(matches)), lambda m, b: F.struct(m.alias("m"), b.alias("b")))

        def with_ends(p: Column) -> Column:
            ends = _running_total(F.transform(p, lambda x: F.length(x["m"]) + F.length(x["b"])))
            return F.zip_with(F.zip_with(p, in_context(p), lambda x, c: F.struct(x["m"].alias("m"), c.alias("near"))), ends, span)

        return F.filter(let(pairs, with_ends), lambda s: s.isNotNull())

    def in_context(pairs: Column) -> Column:
        """For each match, whether a context word is before it or before the list that it continues."""

        def mark(pair: Column) -> Column:
            own = F.right(pair["b"], F.lit(CONTEXT_CHARS)).rlike(rf"(?i)(?:^|[^A-Za-z])(?:{kind.context})")
            return F.when(own, "y").when(F.length(pair["b"]) <= CONTEXT_CHARS, "-").otherwise("n")

        # One letter a match: yes, no, or as the match before.  Each list starts with a yes or no.
        lists = F.split(F.array_join(F.transform(pairs, mark), ""), "(?=[yn])")
        marks = F.array_join(F.transform(lists, lambda x: F.when(x.startswith("y"), F.translate(x, "-", "y")).otherwise(x)), "")
        return F.transform(F.split(marks, ""), lambda c: c == "y")

    def span(pair: Column, end: Column) -> Column:
        score = F.lit(kind.score) + F.when(pair["near"], CONTEXT_BONUS).otherwise(0.0)
        found = F.struct(
            (end - F.length(pair["m"])).alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
            F.lit(kind.name).alias("kind"), F.least(score, F.lit(1.0)).alias("score"),
        )
        # A case expression, as it skips the costlier test when the first fails.
        return F.when(score < LEAST_SCORE, None).when(kind.confirm(pair["m"]), found)

    spans = let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda m: F.when(F.size(m) == 0, none).otherwise(located(m).cast(SPANS)))
    return F.when(F.contains(text, F.lit(kind.hint)), spans).otherwise(none) if kind.hint else spans


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "spans", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add column ``into``: the spans of personal data in each text.

    A span has ``start`` and ``end`` (characters, end exclusive), ``kind`` and
    ``score``.  Spans are ordered by start, then by the order of ``kinds``.
    Spans of one kind never overlap; a proposal that fails its validator is
    dropped and not searched again.  Null and empty texts have no spans.
    Rows are kept as they are, repeated ones too; a column that already has
    the name ``into`` is replaced.
    """
    found = let(whole(text), lambda t: F.array_sort(F.concat(*[_spans_of(t, k, i) for i, k in enumerate(kinds)])))
    return docs.withColumn(into, found)


def listed(spans: Column) -> Column:
    """Spans as one text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data per document: counts of e-mail and IP addresses, card and
    phone numbers, a digest of those spans, and all spans as text."""
    found = find_personal_data(read_table(spark, base, "documents").select("doc_id", "text")).select("doc_id", "spans")

    def of(*names: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*names))

    return found.select(
        "doc_id",
        *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.array_max(F.transform("spans", lambda s: s["score"])).alias("top_score"),
    )
