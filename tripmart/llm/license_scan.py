"""Recognition of texts that are a known licence from end to end.

Copies of a licence differ in line breaks, case, punctuation, spelling and the line
that names the owner.  Each text is brought to a canonical form without these and
hashed, and the digests are joined with those of the known licences.  As one digest
is compared for each text, the cost does not depend on the number of licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.license_texts import LICENSE_TEXTS, TITLES

#: Spellings that mean the same in a licence, and the one they are replaced by.
EQUIVALENT = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "initialise": "initialize",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "merchantibility": "merchantability",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "programme": "program",
    "recognised": "recognized",
    "sub license": "sublicense",
    "utilisation": "utilization",
    "wilful": "willful",
}

#: The words that a licence goes on with after the notice of its owner.
_GRANT = (
    r"(?i:permission\s+(?:is\s+(?:hereby|granted)|to\s+use)|redistribution\s+and\s+use|this\s+software\s+is\s+provided"
    r"|everyone\s+is\s+permitted|this\s+(?:program|library)\s+(?:is\s+free|comes\s+with)|licensed\s+under)\b"
)
_RESERVED = r"(?i:all\s+rights\s+reserved\b)"
#: A notice has a sign, a year or a placeholder.  One without these begins a line, where a sentence of the licence may
#: also go on with "copyright notice" or the like.
_NOTICE = (
    r"(?:(?:©|(?<!\w)(?i:copyright|\(c\))(?=[\s:,-]*(?i:copyright\b|\(c\)|©|(?:19|20)\d\d\b|[<\[{])))"
    r"|(?m:^)[^\w\n©(]*(?i:copyright\b(?!,?\s+(?:notice|holder|owner|licen[sc]e|law|and|or)s?\b(?!\s*:))|\(c\))"
    rf"|(?m:^)[^\w\n]*(?={_RESERVED}))(?:[\s:,-]*(?i:copyright\b|\(c\)|©))*[:,]?"
)
#: A word of an owner's name: a capital, a number, something in brackets or a word that joins names.  A full stop ends the
#: name, but not after an abbreviation.
_NAME = (
    rf"(?!{_GRANT}|{_RESERVED})(?:<[^<>]{{0,80}}>|\[[^\[\]]{{0,80}}\]|\([^()\n]*\)|(?i:\w|co|corp|inc|llc|ltd)\.,?|(?:[\p{{Lu}}\d@&*'-]"
    r"|(?:and|authors?|by|contributors?|de|der|et|its|of|others|present|the|van|von)\b)[^\s.;:!?]*(?:\.[^\s.;:!?]+)*)(?![^\s.])"
)
_GAP = r"[^\S\n]"


def canonical_license(text: Column) -> Column:
    """``text`` in lower case without copyright notices and punctuation, in one spelling and with single spaces.

    A notice is a sign or year and a name.  It fills its line, or the licence goes on right after it; the name may
    run into the next line only if the licence begins there.  Whatever else stands beside a notice stays in the text,
    and so does a notice that is broken elsewhere.
    """
    name = rf"(?:{_GAP}*{_NAME}){{0,20}}"
    reserved = rf"(?:\s*{_RESERVED}[.\s]*)?"
    goes_on = rf"(?:\n{_GAP}*{_NAME}(?:{_GAP}+{_NAME}){{0,8}}\.?{_GAP}*{reserved}|\.?\s*{reserved})(?={_GRANT})"
    notice = rf"{_NOTICE}{name}(?:{goes_on}|\.?{reserved}{_GAP}*(?:(?=\n)|(?<=\n)|$))"
    plain = F.lower(F.regexp_replace(text, notice, "\n"))
    plain = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in EQUIVALENT.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(usual))
    return plain


def license_digest(text: Column) -> Column:
    """The digest of the canonical form; null for a null text and for one without letters or digits."""
    return F.sha2(F.nullif(canonical_license(text), F.lit("")), 256)


def known_licenses(docs: DataFrame, texts: dict[str, str] | None = None) -> DataFrame:
    """``doc_id`` and ``license`` of every row of ``docs``: the licence that the whole text consists of, or null.

    ``texts`` maps identifiers to licence texts (by default, common ones).  A licence may have one of
    its usual ``TITLES`` above it.  If two of them have one canonical form, the first identifier counts.  Null and empty texts are no licence.  Repeated rows and null ids
    pass through, and other columns are ignored.
    """
    rows = [(name, f"{title}\n\n{text}") for name, text in (texts or LICENSE_TEXTS).items() for title in ["", *TITLES.get(name, [])]]
    known = docs.sparkSession.createDataFrame(rows, "license string, text string")
    known = known.groupBy(license_digest(F.col("text")).alias("digest")).agg(F.min("license").alias("license"))
    digests = docs.select("doc_id", license_digest(F.col("text")).alias("digest"))
    return digests.join(F.broadcast(known), "digest", "left").select("doc_id", "license")
