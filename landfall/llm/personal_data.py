"""Find personal data by anchors: one automaton finds them, local parsers find the bounds.

An Aho-Corasick automaton walks each text once and stops at the few places where
personal data can be: at-signs, plus signs, digits, schemes and cue words. A
parser for each kind reads on from there, so a text without anchors costs one
walk, and no pattern is tried at every character.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans.common import table_path
from landfall.session import ship_package

# Kinds in their order at the same place; the last three need more than a pattern: a login, a cue word or a known prefix.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "secret", "account")
SECRET_CUES = ("password", "passwd", "passphrase", "secret", "token", "api_key", "api-key", "apikey")
ACCOUNT_CUES = ("iban", "account", "passport", "ssn", "social security", "tax id", "licence no", "license no")
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "github_pat_", "glpat-", "sk_live_", "sk_test_", "rk_live_", "xoxb-", "xoxp-")

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+(?=@)")
SECRET = re.compile(r"""["']?\s{0,2}[:=]\s{0,2}["']?([^\s"',;]{6,})""")
ACCOUNT = re.compile(r"(?:\s{1,2}(?:no|nr|number))?[\s.:#=]{1,4}([A-Z]{0,3}[0-9](?:[\x20-]?[A-Z0-9]){5,33})(?![A-Za-z0-9])")
KEY = re.compile(r"[A-Za-z0-9_-]{12,}")
# A private key with its closing line, or only its opening line where that is missing.
PRIVATE_KEY = re.compile(r"-----BEGIN (?:[A-Z0-9]+ ){0,3}PRIVATE KEY-----(?:(?:[^-]|-(?!----))*+-----END [A-Z0-9 ]{0,40}-----)?")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")

Span = tuple[int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def iban_end(text: str, at: int) -> int | None:
    """Where the bank account number at ``at`` ends, if its check digits are right; words behind it may look like parts of it."""
    found = IBAN.match(text, at)
    written = found[0] if found else ""
    while len(written) >= 15:
        number = written.replace(" ", "")
        if int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1:
            return at + len(written)
        written = written.rpartition(" ")[0]
    return None


@lru_cache(maxsize=1)
def _anchors():
    """The automaton of all anchors in small letters."""
    import ahocorasick

    anchors = ahocorasick.Automaton()
    for mark in ("@", "+", "://"):
        anchors.add_word(mark, (mark, 1 if mark != "://" else 3))
    for digit in "0123456789":
        anchors.add_word(digit, ("digit", 1))
    for kind, cues in (("secret", SECRET_CUES), ("account", ACCOUNT_CUES)):
        for cue in cues:
            anchors.add_word(cue, (kind, len(cue)))
    for prefix in KEY_PREFIXES:
        anchors.add_word(prefix.lower(), ("key", len(prefix)))
    anchors.add_word("-----begin ", ("private key", 11))
    anchors.make_automaton()
    return anchors


def personal_spans(text: str | None) -> dict[str, list[Span]]:
    """Spans of each kind in the text, as start and end in characters, in rising order.

    Spans of a kind don't overlap. A candidate that fails its kind's check is
    passed over as a whole. A null or empty text has none. What follows a secret's
    cue word counts if it holds a digit, and a bank account number needs no cue.
    """
    spans: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)  # up to where each kind has read

    def keep(kind: str, start: int, end: int, valid: bool) -> None:
        done[kind] = end
        if valid:
            spans[kind].append((start, end))

    # Only A-Z change, so places stay the same.
    small = (text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    for last, (anchor, length) in _anchors().iter(small) if small else ():
        at = last + 1 - length
        if anchor == "digit":
            if at >= done["ip"]:
                chain = NUMBERS.match(text, at)
                done["ip"], parts, start = chain.end(), chain[0].split("."), at
                for i in range(0, len(parts) - 3, 4):
                    four = parts[i : i + 4]
                    end = start + sum(map(len, four)) + 3
                    if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255 for p in four):
                        spans["ip"].append((start, end))
                    start = end + 1
            if at >= done["card"] and (found := CARD.match(text, at)):
                digits = re.sub("[^0-9]", "", found[0])
                keep("card", at, found.end(), 14 <= len(digits) <= 19 and passes_luhn(digits))
            if at - 2 >= done["account"] and "A" <= text[at - 1] <= "Z" and not text[at - 3 : at - 2].isalnum() and (end := iban_end(text, at - 2)):
                keep("account", at - 2, end, True)
        elif anchor == "@":
            if found := DOMAIN.match(text, at + 1):
                start = at
                while start > done["email"] and text[start - 1] in LOCAL:
                    start -= 1
                if start < at:
                    keep("email", start, found.end(), True)
        elif anchor == "+":
            if at >= done["phone"] and (found := PHONE.match(text, at)):
                keep("phone", at, found.end(), 10 <= sum("0" <= c <= "9" for c in found[0]) <= 15)
        elif anchor == "://":
            if found := LOGIN.match(text, at + 3):
                keep("login", found.start(), found.end(), True)
        elif anchor == "key":
            if at >= done["secret"] and text.startswith(KEY_PREFIXES, at) and not text[at - 1 : at].isalnum() and (found := KEY.match(text, at)):
                keep("secret", at, found.end(), any("0" <= c <= "9" for c in found[0]))
        elif anchor == "private key":
            if at >= done["secret"] and (found := PRIVATE_KEY.match(text, at)):
                keep("secret", at, found.end(), True)
        else:
            found = {"secret": SECRET, "account": ACCOUNT}[anchor].match(text, last + 1)
            if found and found.start(1) >= done[anchor]:
                keep(anchor, found.start(1), found.end(1), any("0" <= c <= "9" for c in found[1]))
    return spans


def listed(spans: dict[str, list[Span]], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of all spans of ``kinds``, by start and then by kind, joined by commas."""
    rows = sorted((start, rank, end) for rank, kind in enumerate(kinds) for start, end in spans[kind])
    return ",".join(f"{kinds[rank]}:{start}:{end}" for start, rank, end in rows)


def masked(text: str | None) -> str | None:
    """The text with each span of personal data replaced by its kind, such as ``<email>``; overlapping spans by the first."""
    out, at = [], 0
    spans = personal_spans(text)
    for start, rank, end in sorted((start, rank, end) for rank, kind in enumerate(KINDS) for start, end in spans[kind]):
        if start >= at:
            out += [text[at:start], f"<{KINDS[rank]}>"]
        at = max(at, end)
    return text and "".join(out) + text[at:]


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by the name of its kind; a null text stays null."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([masked(t) for t in texts], dtype=object)

    return docs.withColumn(text_col, run(F.col(text_col)))


def span_report(text: Column) -> Column:
    """For each text the number of spans of the base kinds, a digest of these and the list of all spans."""

    @F.pandas_udf(", ".join(f"n_{kind} long" for kind in BASE_KINDS) + ", base_sha256 string, spans string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [*(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"]
        for texts in batches:
            rows = []
            for spans in map(personal_spans, texts):
                digest = hashlib.sha256(listed(spans, BASE_KINDS).encode()).hexdigest()
                rows.append((*(len(spans[kind]) for kind in BASE_KINDS), digest, listed(spans, KINDS)))
            yield pd.DataFrame(rows, columns=names)

    return run(text)


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the base spans, and all spans in characters."""
    ship_package(spark)
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return docs.select("doc_id", span_report(F.col("text")).alias("found")).select("doc_id", "found.*")
