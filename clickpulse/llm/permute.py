"""Keyed one-to-one replacements of strings that keep their form.

Every character is replaced by one of the same class: digits by digits,
vowels by vowels, consonants by consonants, letters of a script by letters of
that script.  The characters of a string are digits of one mixed-radix number,
and a keyed permutation of all such numbers gives the replacement.  Strings of
one form therefore never share a replacement, and no string of more than one
possible value is left as it is.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b

# Alphabets within which a character is replaced; others stay.
CLASSES = [
    "01",
    "23456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "áéíóúàèìòùâêîôûäëïöü",
    "αεηιοω",
    "βγδζθκλμνξπρστφχψ",
    "аеиоуэюя",
    "бвгдзклмнпрстфхцчшщ",
    "".join(map(chr, range(0x5D0, 0x5EB))),
    "".join(map(chr, range(0x627, 0x63B))),
    "".join(map(chr, range(0x905, 0x939))),
    "".join(map(chr, range(0x3042, 0x3093))),
    "".join(map(chr, range(0x4E00, 0x9FA6))),
    "".join(map(chr, range(0xAC00, 0xD7A4))),
]
CLASS_OF = {c: members for members in CLASSES for c in members}
PLACE_OF = {c: i for members in CLASSES for i, c in enumerate(members)}
HEX = "0123456789abcdef"


def rounds(x: int, half: int, key: bytes, order: range) -> int:
    """A keyed Feistel permutation of numbers of ``2 * half`` bits; reversed order inverts it."""
    left, right = x >> half, x & ((1 << half) - 1)
    if order.step < 0:
        left, right = right, left
    for i in order:
        digest = blake2b(right.to_bytes(half // 8 + 1, "big") + bytes([i]), key=key, digest_size=half // 8 + 1).digest()
        left, right = right, left ^ (int.from_bytes(digest, "big") & ((1 << half) - 1))
    return (right << half | left) if order.step < 0 else (left << half | right)


def moved(x: int, size: int, key: bytes) -> int:
    """Another number below ``size``, one-to-one; only a single number stays."""
    half = max(1, (size - 1).bit_length() + 1 >> 1)

    def walk(x: int, order: range) -> int:
        x = rounds(x, half, key, order)
        while x >= size:
            x = rounds(x, half, key, order)
        return x

    return walk((walk(x, range(4)) + 1) % size, range(3, -1, -1))


@lru_cache(maxsize=100_000)
def replaced(value: str, key: bytes, hexadecimal: bool = False) -> str:
    """The replacement of ``value``; upper and lower case are kept but count as the same."""
    lower = [c.lower() if len(c.lower()) == 1 else c for c in value]
    classes = [HEX if hexadecimal and c in HEX else CLASS_OF.get(c, c) for c in lower]
    size, number = 1, 0
    for c, members in zip(lower, classes, strict=True):
        size *= len(members)
        number = number * len(members) + (HEX.index(c) if members is HEX else PLACE_OF.get(c, 0))
    number = moved(number, size, key)
    out = []
    for c, members in zip(reversed(value), reversed(classes), strict=True):
        number, place = divmod(number, len(members))
        out.append(c if len(members) == 1 else members[place].upper() if c.isupper() else members[place])
    return "".join(reversed(out))
