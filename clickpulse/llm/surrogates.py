"""Personal data and secrets in texts, replaced by keyed surrogates.

A surrogate has the type, script and format of what it replaces, and given
names keep their gender.  The same entity gets the same surrogate wherever it
occurs, and different entities get different ones, because each replacement is
a keyed permutation of all strings of its form.  Before texts are changed, the
surrogates of all entities in the corpus are checked: none may equal another's
or a real entity.  If some do, another version of the key is tried.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm import text
from clickpulse.llm.frames import saved
from clickpulse.llm.grams import BYTE_KIND
from clickpulse.llm.permute import moved, replaced

# Given names that are recognised, by gender and script; a surrogate comes from the same row.
GIVEN_NAMES = [
    "James John Robert Michael David Richard Thomas Daniel Matthew Anthony Steven Andrew Kenneth Brian Kevin Hans "
    "Jürgen Wolfgang Stefan Andreas Pierre Jacques François Philippe Antoine Carlos Miguel Javier Fernando Alejandro",
    "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Margaret Sandra Ashley Emily Michelle "
    "Ursula Monika Sabine Petra Katrin Claire Sophie Camille Isabelle Nathalie Carmen Lucía Elena Pilar Mercedes",
    "Александр Сергей Дмитрий Андрей Алексей Иван Михаил Николай Владимир Павел",
    "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Екатерина Юлия",
]
POOLS = [row.split() for row in GIVEN_NAMES]
POOL_OF = {name: pool for pool in POOLS for name in pool}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sra Господин Госпожа".split()

WORD = r"[^\W\d_]"
CAPITAL = rf"(?=[^\W\d_a-zß-öø-ÿа-я]){WORD}"
SURNAME = rf"{CAPITAL}{WORD}+(?:[-'’]{WORD}+)*"
NAMES = "|".join(POOL_OF)

# What is looked for, by type, first match first.
PATTERNS = {
    "email": r"(?<![\w.+%-])[\w.+%-]*\w@\w[\w-]*(?:\.[\w-]*\w)+",
    "key": r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b|\b(?:gh[pousr]_|sk-|xox[abp]-)[\w-]{16,}",
    # A quoted value ends at its closing quote, any other at white space.
    "secret": r"(?i:(?<![^\W_])(?:password|passwd|pwd|token|secret|api[_-]?key)(?:[_-][^\W_]+)*[\"']?\s*[=:]+>?\s*)"
    r"(?P<quote>[\"'](?=[^\s]))?(?P<value>(?(quote)(?:\\.|(?!(?P=quote)|\n\n)[\s\S])+(?=(?P=quote))|\S{6,}))",
    "hex": r"\b(?=[a-f]*\d)[0-9a-f]{32,64}\b",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "national_id": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?![\w-])|(?<![\w.+-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w.-]*\w)|(?<!\w)\+\d(?:[ .-]?\d){8,13}\b",
    "person": rf"(?:\b(?:{'|'.join(TITLES)})\b\.? +)(?P<titled>(?:{CAPITAL}{WORD}+ +)?{SURNAME})|\b(?P<named>(?:{NAMES}) +{SURNAME})",
}
ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))

# Words that call for a search of the whole text.
CALLS = [*TITLES, *POOL_OF, "password", "passwd", "pwd", "token", "secret", "api", "apikey"]
# Elsewhere only the surroundings of digits and at signs are searched, this many characters each way.
REACH = 256
SIGNS = re.compile(r"[0-9@]+")
VERSIONS = 5


def luhn_digit(digits: list[int]) -> int:
    """The check digit that follows the digits of a card number."""
    doubled = [d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
    return -sum(doubled) % 10


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The replacement of one entity."""
    if kind == "person":
        return " ".join(name_part(part, key) for part in value.split(" "))
    if kind == "email":
        user, _, domain = value.rpartition("@")
        name, dot, top = domain.rpartition(".")
        return f"{replaced(user, key)}@{replaced(name, key)}{dot}{top}"
    if kind == "key":
        return value[:4] + replaced(value[4:], key)
    if kind == "ip":
        number = 0
        for part in value.split("."):
            number = number * 256 + int(part)
        return ".".join(str(b) for b in moved(number, 1 << 32, key).to_bytes(4, "big"))
    if kind == "card":
        digits = [int(c) for c in value if c.isdigit()]
        new = [int(c) for c in replaced("".join(map(str, digits[1:-1])), key)]
        valid = luhn_digit(digits[:-1]) == digits[-1]
        last = luhn_digit([digits[0], *new]) if valid else (luhn_digit([digits[0], *new]) + digits[-1] - luhn_digit(digits[:-1])) % 10
        left = iter([digits[0], *new, last])
        return "".join(str(next(left)) if c.isdigit() else c for c in value)
    if kind == "phone" and value[0] == "+":
        country = re.match(r"\+(?:1|7|\d\d)", value).group()
        return country + replaced(value[len(country) :], key)
    if kind == "iban":
        return value[:2] + replaced(value[2:], key)
    return replaced(value, key, hexadecimal=bool(re.fullmatch(r"[0-9a-f]+", value)))


def name_part(part: str, key: bytes) -> str:
    """The surrogate of one word of a name; given names stay within their gender and script."""
    pool = POOL_OF.get(part)
    if pool:
        return pool[moved(pool.index(part), len(pool), key)]
    new = replaced(part, key)
    while new in POOL_OF:
        new = replaced(new, key)
    return new


def stretches(body: str) -> Iterator[tuple[int, int]]:
    """The surroundings of digits and at signs, joined where they meet and cut between words."""
    start = end = 0
    for sign in SIGNS.finditer(body):
        if sign.start() - REACH > end:
            if end:
                yield start, end
            start = max(0, body.rfind(" ", 0, sign.start() - REACH))
        end = body.find(" ", sign.end() + REACH)
        if end < 0:
            break
    if end:
        yield start, end if end > 0 else len(body)


def entities(body: str, whole: bool = True) -> Iterator[tuple[str, int, int]]:
    """Type, start and end of each entity of a text, in order, without overlaps.

    A surname found in full once is also found on its own further on.  Names
    and named secrets are found only when the ``whole`` text is searched.
    """
    surnames: set[str] = set()
    found = []
    parts = [(0, len(body))] if whole else stretches(body)
    for match in (m for a, b in parts for m in ANY.finditer(body, a, b)):
        kind = next(k for k in PATTERNS if match[k] is not None)
        inner = next((g for g in ("value", "titled", "named") if match[g] is not None), kind)
        found.append((kind, *match.span(inner)))
        if kind == "person":
            surnames.add(match[inner].split(" ")[-1])
    if surnames:
        alone = re.compile(rf"\b(?:{'|'.join(map(re.escape, sorted(surnames)))})\b")
        taken = np.array([(a, b) for _, a, b in found])
        for match in alone.finditer(body):
            if not ((taken[:, 0] < match.end()) & (taken[:, 1] > match.start())).any():
                found.append(("person", *match.span()))
    return iter(sorted(found, key=lambda e: e[1]))


def call_hashes() -> np.ndarray:
    """The sorted hashes of the words that call for a search, in lower case."""
    return np.sort(text.word_hashes(pa.array([" ".join(CALLS)]))[0])


def suspects(texts: pa.Array, calls: np.ndarray) -> list[tuple[int, bool]]:
    """The places of the texts that may hold an entity, and whether to search them whole."""
    data, offsets = text.utf8(texts)
    signs = np.flatnonzero(((data >= ord("0")) & (data <= ord("9"))) | (data == ord("@")))
    starts, ends = text.runs(BYTE_KIND[data] == 1, offsets)
    words = text.span_hashes(text.LOWER[data], starts, ends)
    capital = (data >= ord("A")) & (data <= ord("Z"))
    key_like = (ends - starts >= 20) & capital[starts] & capital[np.minimum(starts + 1, len(data) - 1)]
    called = starts[(calls[np.searchsorted(calls[:-1], words)] == words) | key_like]
    text_of = [np.searchsorted(offsets, at, side="right") - 1 for at in (signs, called)]
    whole = set(text_of[1].tolist())
    return [(i, i in whole) for i in np.union1d(*text_of).tolist()]


def checked_key(documents: DataFrame, key: bytes) -> bytes:
    """The first version of the key under which no surrogate in the corpus clashes.

    A clash is a surrogate that two entities share or that is itself a real
    entity.  If every version has some, the one with the fewest is taken;
    entities still keep different surrogates, as these are permutations.
    """
    calls = call_hashes()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.steps(batch, "text"):
                texts = part.column("text")
                found = {
                    (kind, body[a:b])
                    for row, whole in suspects(texts, calls)
                    for body in [texts[row].as_py()]
                    for kind, a, b in entities(body, whole)
                }
                if found:
                    kinds, values = zip(*found, strict=True)
                    yield pa.record_batch({"kind": pa.array(kinds), "value": pa.array(values)})

    known = saved(documents.select("text").mapInArrow(find, "kind string, value string").distinct())
    best = None
    for version in range(VERSIONS):
        own = key + bytes([version])

        def replace(batches: Iterator[pa.RecordBatch], own: bytes = own) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs = zip(batch.column("kind").to_pylist(), batch.column("value").to_pylist(), strict=True)
                new = pa.array([surrogate(kind, value, own) for kind, value in pairs], pa.string())
                yield pa.record_batch({"kind": batch.column("kind"), "value": new})

        new = known.mapInArrow(replace, "kind string, value string")
        both = known.withColumn("real", F.lit(1)).union(new.withColumn("real", F.lit(0)))
        clashes = both.groupBy("kind", "value").agg(F.count("*").alias("n"), F.min("real").alias("real")).filter("n > 1 and real = 0").count()
        if best is None or clashes < best[0]:
            best = clashes, own
        if not clashes:
            break
    return best[1]


def replace_personal_data(documents: DataFrame, key: bytes = b"surrogates", report: bool = False) -> DataFrame:
    """Replaces personal data and secrets in ``text`` by surrogates.

    All columns and rows are kept, in any number and with any names; only
    ``text`` changes.  With ``report``, returns doc_id, text, n_replaced and
    kinds (the distinct types found, sorted) instead.  Null and empty texts
    stay as they are.  ``key`` should be secret: whoever has it can undo the
    replacement.
    """
    own, calls = checked_key(documents, key), call_hashes()

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.steps(batch, "text"):
                texts = part.column("text")
                new, mask, counts = [], np.zeros(len(texts), bool), np.zeros(len(texts), np.int32)
                kinds: list[list[str]] = [[] for _ in range(len(texts))]
                for row, whole in suspects(texts, calls):
                    body, out, done = texts[row].as_py(), [], 0
                    for kind, a, b in entities(body, whole):
                        out += [body[done:a], surrogate(kind, body[a:b], own)]
                        done = b
                        counts[row] += 1
                        kinds[row].append(kind)
                    if out:
                        new.append("".join([*out, body[done:]]))
                        mask[row] = True
                texts = pc.replace_with_mask(texts, pa.array(mask), pa.array(new, texts.type))
                if report:
                    listed = pa.array([sorted(set(k)) for k in kinds], pa.list_(pa.string()))
                    yield pa.record_batch({"doc_id": part.column("doc_id"), "text": texts, "n_replaced": counts, "kinds": listed})
                else:
                    yield part.set_column(part.schema.get_field_index("text"), part.schema.field("text"), texts)

    if report:
        return documents.select("doc_id", "text").mapInArrow(
            stream, "doc_id long, text string, n_replaced int, kinds array<string>"
        )
    return documents.mapInArrow(stream, documents.schema)
