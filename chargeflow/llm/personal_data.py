"""Personal data in texts: plain identifiers, and those disguised by look-alikes or spelled-out signs."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm.lookalikes import FOLD, LOOKALIKES
from chargeflow.llm.tables import read_table, releasing

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A number is only tried at its first digit; a later start would end the same way.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_ODD = re.compile("[" + "".join(map(re.escape, LOOKALIKES)) + "]")

# Digits as words in English, German, French and Spanish.
_DIGITS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
    "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6",
    "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8",
    "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7",
    "ocho": "8", "nueve": "9",
}
_WORDS = "|".join(sorted(_DIGITS, key=len, reverse=True))
_SPELLED = re.compile(rf"\b(?i:{_WORDS})(?:[ -](?i:{_WORDS})){{2,}}\b")
_DIGIT = re.compile(rf"(?i:{_WORDS})")
# "name (at) site [dot] org", and "name at site dot org" where the dots are spelled
# out too and a common top-level domain ends it.
_SIGN = re.compile(
    r" ?[\[({<] ?(?:(?P<at>(?i:at|@|arroba|chez))|(?i:dot|punkt|point|punto|\.)) ?[\])}>] ?"
    r"|(?P<at2>(?<=[A-Za-z0-9]) (?i:at) (?=[A-Za-z0-9-]+(?: (?i:dot) [A-Za-z0-9-]+)* (?i:dot) "
    r"(?i:com|org|net|edu|gov|info|io|co|eu|de|fr|es|uk|us|at|ch)\b))"
    r"|(?<=[A-Za-z0-9]) (?i:dot) (?=[A-Za-z0-9])")
_MAYBE_SIGN = re.compile(r"[\[({<] ?(?i:at|@|arroba|chez|dot|punkt|point|punto|\.) ?[\])}>]| (?i:dot) ")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping e-mail addresses, found from each @ outwards."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Identifiers written as usual: (kind, start, end) by kind, then start."""
    spans = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def _undisguised(text: str) -> tuple[str, list[int], list[int], list[tuple[int, int]]]:
    """The text with disguises undone, and what maps it back.

    Returns the new text, the starts of its pieces there and in the source,
    and the source spans that were rewritten.
    """
    folded = text.translate(FOLD)
    edits = [(m.start(), m.end(), "@" if m["at"] or m["at2"] else ".") for m in _SIGN.finditer(folded)]
    for run in _SPELLED.finditer(folded):
        last = run.start()
        for m in _DIGIT.finditer(folded, *run.span()):
            edits.append((last, m.end(), _DIGITS[m[0].lower()]))
            last = m.end()
    changed = [m.span() for m in _ODD.finditer(text)]
    pieces, here, there, size, last = [], [0], [0], 0, 0
    for start, end, new in sorted(edits):
        if start < last:
            continue
        for piece, source in ((folded[last:start], last), (new, start)):
            here.append(size)
            there.append(source)
            pieces.append(piece)
            size += len(piece)
        here.append(size)
        there.append(end)
        changed.append((start, end))
        last = end
    pieces.append(folded[last:])
    return "".join(pieces), here, there, sorted(changed)


def personal_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The plain identifiers of a text, and those that only show once disguises are undone.

    Both are lists of (kind, start, end) in code points of the given text.  A
    disguised identifier is left out where it overlaps a plain one of its kind.
    """
    plain = plain_spans(text)
    if not (_ODD.search(text) or _MAYBE_SIGN.search(text) or _SPELLED.search(text)):
        return plain, []
    undone, here, there, changed = _undisguised(text)
    starts, hidden = [c[0] for c in changed], []
    if not changed:
        return plain, []

    def source(at: int) -> int:
        piece = bisect_right(here, at) - 1
        return there[piece] + at - here[piece]

    taken: dict[str, list[tuple[int, int]]] = {}
    for kind, start, end in plain:
        taken.setdefault(kind, []).append((start, end))
    for kind, start, end in plain_spans(undone):
        last = bisect_right(here, end - 1) - 1
        # The last character may stand for a longer source passage, which ends where the next piece begins.
        whole = last + 1 < len(here) and here[last + 1] == end
        start, end = source(start), there[last + 1] if whole else source(end - 1) + 1
        touched = bisect_right(starts, end - 1) - 1
        own = taken.get(kind, [])
        near = bisect_right(own, (end, -1)) - 1
        if touched >= 0 and changed[touched][1] > start and not (near >= 0 and own[near][1] > start):
            hidden.append((kind, start, end))
    return plain, hidden


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs`` (doc_id, text).

    Returns doc_id, the number of spans of each kind (n_email, n_ip, n_card,
    n_phone), spans (``kind:start:end`` by kind, then start, comma-joined) and
    base_sha256 (the hash of that string for plain identifiers alone).  Offsets
    count code points.  Null and empty texts have no spans; rows are independent.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, base, joined = [], [], []
            for text in batch["text"]:
                plain, hidden = personal_spans(text.as_py() or "")
                both = sorted(plain + hidden, key=lambda s: (KINDS.index(s[0]), s[1])) if hidden else plain
                counts.append([sum(s[0] == kind for s in both) for kind in KINDS])
                base.append(hashlib.sha256(_joined(plain).encode()).hexdigest())
                joined.append(_joined(both))
            columns = list(zip(*counts)) or [[]] * len(KINDS)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(c, pa.int64()) for c in columns], pa.array(base, pa.string()),
                 pa.array(joined, pa.string())],
                names=["doc_id", *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        releasing(find), "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def masked(text: str) -> str:
    """The text with every identifier replaced by its kind in angle brackets."""
    plain, hidden = personal_spans(text)
    out, last = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in plain + hidden):
        if start >= last:
            out += [text[last:start], f"<{kind}>"]
        last = max(last, end)
    return "".join([*out, text[last:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with identifiers masked in ``text``, and ``n_chars`` (if there) to match.

    All other columns and all rows stay; a null text stays null.
    """
    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else masked(t) for t in (text.as_py() for text in batch["text"])]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    out = docs.mapInArrow(releasing(mask), docs.schema)
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(length))
    return out


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data found in every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
